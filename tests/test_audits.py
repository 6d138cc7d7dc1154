"""Tests for audit edge cases that the source tables do not cover."""

from tests.builders import day, in_month, trip, create_trips_df
from tests.compare import assert_rows
from tripflow.operators import audits, drift, refunds
from tripflow.operators.months import generate_month_range


def test_finds_duplicates_across_more_than_64_months(spark):
    duplicates = [
        trip(source_month=month) for month in generate_month_range("2010-01", 130)
    ]
    trips = create_trips_df(spark, duplicates * 2 + [trip(extra=1.0)])
    actual = audits.find_cross_month_duplicates(trips).select(
        "first_month", "last_month", "month_count"
    )
    assert_rows(actual, [("2010-01", "2020-10", 130)])


def test_duplicate_refunds_match_distinct_charges(spark):
    charge = trip(vendorid=None)
    refund = charge | {"fare_amount": -10.0, "source_month": "2021-02"}
    other_fare = charge | {"fare_amount": 10.5}
    trips = create_trips_df(spark, [charge] * 500 + [refund] * 501 + [other_fare])
    pairs = refunds.match_refunds(trips)
    expected = [(500 + rank, rank) for rank in range(1, 501)] + [(1001, None)]
    assert_rows(pairs.select("refund_seq", "charge_seq"), expected)


def test_refunded_charge_is_deducted_from_silver_revenue_once(spark):
    refund = trip(fare_amount=-10.0, total_amount=-12.0)
    trips = create_trips_df(spark, [trip(), trip(), refund, refund, trip(minutes=11)])
    assert_rows(
        refunds.compute_net_daily_revenue(trips), [(day(1), 24.0, 1, 12.0, 12.0)]
    )


def test_drift_flags_unit_change_and_null_column_but_not_single_outlier(spark):
    in_kilometres = in_month("2021-03", trip_distance=3.2, extra=None)
    rows = [in_month("2021-01"), in_kilometres] * 100 + [
        in_month("2021-04", vendorid=6)
    ]
    drifted = (
        drift.monthly_drift(create_trips_df(spark, rows))
        .filter("drifted")
        .drop("drifted")
    )
    expected = [
        ("2021-03", "2021-01", name, 1.0) for name in ("trip_distance", "extra")
    ]
    assert_rows(drifted, expected)


def test_detects_drift_in_fractional_and_large_values(spark):
    changed_values = {
        "mta_tax": 0.0,
        "improvement_surcharge": 0.003,
        "total_amount": 40_000.0,
    }
    rows = [
        in_month("2021-01", total_amount=400.0),
        in_month("2021-02", **changed_values),
    ] * 500
    drifted = drift.monthly_drift(create_trips_df(spark, rows)).filter("drifted")
    assert_rows(
        drifted.select("column_name", "shift"), [(name, 1.0) for name in changed_values]
    )


def test_diff_reports_updated_row_as_delete_and_insert(spark):
    old_trips = create_trips_df(spark, [trip(), trip(tip_amount=None), trip(extra=1.0)])
    new_trips = create_trips_df(
        spark, [trip(extra=0.5), trip(tip_amount=float("nan")), trip()]
    )
    assert_rows(
        audits.diff_rows(old_trips, new_trips).select("old_seq", "new_seq"),
        [(3, None), (None, 1)],
    )
