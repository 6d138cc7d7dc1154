"""Tests comparing approximate, sampled and robust statistics with exact pandas/NumPy results."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df, trip, create_trips_df
from tests.compare import assert_rows
from tripflow.operators import estimates
from tripflow.operators.robust import huber_mean
from tripflow.queries import estimates as queries
from tripflow.schemas import MONTH, TRIP


def huber_by_bisection(values, delta=2.0):
    """Return the Huber mean: the midpoint of the interval where clipped residuals sum to zero."""
    values = np.asarray(values, dtype=float)

    def find_boundary(threshold):
        low, high = values.min(), values.max()
        for _ in range(200):
            mid = low / 2 + high / 2
            residual_sum = np.clip(values - mid, -delta, delta).sum()
            low, high = (mid, high) if residual_sum > threshold else (low, mid)
        return low

    return find_boundary(1e-9) / 2 + find_boundary(-1e-9) / 2


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir, trips):
    valid_trips = trips[(trips.trip_distance > 0) & (trips.fare_amount > 0)]
    rows = queries.approx_trip_quantiles(spark, any_dir).collect()
    assert len(rows) == 3 * (valid_trips[MONTH].nunique() + 1)
    for row in rows:
        scope = (
            valid_trips
            if row.scope_name == "all"
            else valid_trips[valid_trips[MONTH] == row.scope_name]
        )
        values = np.sort(scope[row.measure_name].dropna())
        assert row.value_count == len(values)
        for percentile in (50, 90, 99):
            ranks = 1 + np.flatnonzero(
                np.isclose(values, row[f"p{percentile}"], rtol=1e-12, atol=0)
            )
            assert (
                np.abs(ranks - percentile / 100 * len(values)).min()
                <= 0.002 * len(values) + 1
            )


def test_all_null_measure_has_no_quantiles(spark):
    quantiles = estimates.estimate_trip_quantiles(
        create_trips_df(spark, [trip(minutes=None)])
    )
    expected = [("fare_amount", 10.0), ("trip_distance", 2.0)] * 2
    assert_rows(quantiles.select("measure_name", "p99"), expected)


def test_approx_distinct_count_is_within_one_percent(spark, any_dir, trips):
    rows = queries.approx_distinct_trips(spark, any_dir).collect()
    assert len(rows) == trips[MONTH].nunique()
    for month, row_count, cumulative_rows, distinct_count, cumulative_distinct in rows:
        for scope, reported_count, estimate in [
            (trips[trips[MONTH] == month], row_count, distinct_count),
            (trips[trips[MONTH] <= month], cumulative_rows, cumulative_distinct),
        ]:
            exact = len(scope.drop_duplicates(list(TRIP)))
            assert estimate <= reported_count == len(scope)
            assert abs(estimate - exact) <= max(2, exact / 100)


def test_ten_percent_sample_estimates_daily_revenue(spark, any_dir, trips):
    amounts_by_date = dict(
        list(trips.total_amount.fillna(0).groupby(trips.pickup_date))
    )
    rows = queries.sampled_revenue_estimate(spark, any_dir).collect()
    assert len(rows) == len(amounts_by_date)
    for date, row_count, sample_size, estimate in rows:
        amounts = amounts_by_date[date]
        assert (row_count, sample_size) == (len(amounts), math.ceil(len(amounts) / 10))
        stddev = amounts.std() if row_count > 1 else 0.0
        assert (
            abs(estimate - amounts.sum())
            <= 6 * row_count * stddev / sample_size**0.5 + 0.01
        )


def test_sample_is_deterministic_and_unbiased_by_row_order(spark):
    row_seq_col = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(19_999)))
    single_day_trips = create_trips_df(spark, [trip()]).withColumn(
        "row_seq", row_seq_col
    )
    sample = (
        estimates.stratified_sample_by_day(single_day_trips)
        .select("row_seq", "weight")
        .toPandas()
    )
    repartitioned_sample = estimates.stratified_sample_by_day(
        single_day_trips.repartition(5)
    ).select("row_seq", "weight")
    assert_rows(repartitioned_sample, sample.itertuples(index=False))
    assert sample.weight.sum() == 20_000
    assert (sample.row_seq // 5000).value_counts().between(420, 580).all()


def test_robust_distance_matches_bisection_reference(spark, any_dir, trips):
    valid_trips = trips[trips.trip_distance > 0]
    distances_by_date = valid_trips.trip_distance.groupby(valid_trips.pickup_date)
    actual = {
        row[0]: row[1:]
        for row in queries.robust_daily_distance(spark, any_dir).collect()
    }
    assert len(actual) == distances_by_date.ngroups
    for date, miles in distances_by_date:
        assert actual[date] == pytest.approx(
            (len(miles), miles.mean(), huber_by_bisection(miles))
        )


def test_huber_mean_handles_ties_gaps_and_extreme_outliers(spark):
    rng = random.Random(5)
    groups = [
        [3.0],
        [1.0, 5.0],
        [1.0, 11.0],
        [0.1, 4.1],
        [1.0, 2.0, 1e30],
        [1e30] * 3 + [1.0],
    ]
    groups += [
        [rng.randint(1, 9) * 1.0 for _ in range(rng.randint(1, 6))] for _ in range(300)
    ]
    groups.append([rng.lognormvariate(1, 1) for _ in range(3000)])
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    counts = (
        create_df(spark, rows, {"key": "int", "x": "double"})
        .groupBy("key", "x")
        .count()
    )
    actual = pd.Series(
        dict(huber_mean(counts, ["key"], "x", "count", 2.0).collect())
    ).sort_index()
    assert list(actual) == pytest.approx(
        [huber_by_bisection(values) for values in groups]
    )
