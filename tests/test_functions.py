"""Tests for column expressions."""

import random
from datetime import date

import pytest

from tests.builders import create_df, trip, create_trips_df
from tests.compare import assert_rows, collect_rows
from tripflow.functions import dates, numeric
from tripflow.functions.trips import is_complete, trip_fingerprint, trip_minutes

NAN, INF = float("nan"), float("inf")


def create_doubles_df(spark, values):
    return create_df(spark, [(value,) for value in values], {"x": "double"})


def test_sum_of_cents_is_exact_under_any_partitioning(spark):
    rng = random.Random(1)
    cents = [rng.randint(-(10**7), 10**7) for _ in range(5000)]
    amounts = create_doubles_df(spark, [value / 100 for value in cents])
    for num_partitions in (1, 7):
        total = (
            amounts.repartition(num_partitions).agg(numeric.stable_sum("x")).first()[0]
        )
        assert total == sum(cents) / 100


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.1, 0.2, -0.3], 0.0),
        ([0.001, 0.0004], pytest.approx(0.0014)),
        ([1.5, NAN, None], 1.5),
        ([NAN, None], None),
        ([1e308, 1.0], 1e308),
        ([INF, 1.0], INF),
    ],
)
def test_stable_sum_handles_edge_cases(spark, values, expected):
    assert (
        create_doubles_df(spark, values).agg(numeric.stable_sum("x")).first()[0]
        == expected
    )


def test_safe_divide_returns_null_for_invalid_input_or_overflow(spark):
    pairs = [
        (1.0, 4.0),
        (1.0, 0.0),
        (1e308, 1e-9),
        (NAN, 1.0),
        (None, 1.0),
        (-3.0, 2.0),
    ]
    df = create_df(spark, pairs, {"a": "double", "b": "double"})
    quotients = [
        value for (value,) in collect_rows(df.select(numeric.safe_divide("a", "b")))
    ]
    assert quotients == [0.25, None, None, None, None, -1.5]


def test_duration_uses_wall_clock_time(spark):
    minutes = [40, 90, -5, 0, 0.0001, None]
    pickup_times = ["2021-03-14 02:30", "2021-11-07 00:45"] + ["2021-01-01 08:00"] * 4
    trips = create_trips_df(spark, map(trip, pickup_times, minutes))
    assert [
        value for (value,) in collect_rows(trips.select(trip_minutes()))
    ] == pytest.approx(minutes)


def test_iso_weeks_across_year_boundary(spark):
    df = create_df(
        spark, [(date(2021, 1, 3),), (date(2021, 1, 4),), (None,)], {"d": "date"}
    )
    date_parts = df.select(
        dates.iso_year("d"), dates.iso_week("d"), dates.day_of_week("d")
    )
    assert_rows(date_parts, [(2020, 53, 1), (2021, 1, 2), (None, None, None)])


def test_month_start_is_null_for_invalid_month(spark):
    months = create_df(spark, [("2021-02",), ("2021-13",)], {"m": "string"})
    assert_rows(months.select(dates.month_start("m")), [(date(2021, 2, 1),), (None,)])


def test_fingerprint_treats_nan_as_null_and_distinguishes_null_positions(spark):
    fees = [(None, 0.5), (NAN, 0.5), (0.5, None), (0.0, 0.5), (-0.0, 0.5)]
    trips = create_trips_df(
        spark, (trip(extra=extra, mta_tax=tax) for extra, tax in fees)
    )
    null, nan, shifted_null, zero, negative_zero = collect_rows(
        trips.select(trip_fingerprint())
    )
    assert null == nan != shifted_null
    assert zero == negative_zero != null


def test_is_complete_accepts_empty_string_but_not_nan_or_null(spark):
    trips = create_trips_df(
        spark, [trip(store_and_fwd_flag=""), trip(extra=NAN), trip(vendorid=None)]
    )
    assert collect_rows(trips.select(is_complete())) == [(True,), (False,), (False,)]
