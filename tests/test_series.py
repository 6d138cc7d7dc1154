"""Tests for daily time series metrics."""

from datetime import date, timedelta

import pytest

from tests.builders import (
    day,
    make_daily_metrics,
    create_df,
    create_series_df,
    trip,
    create_trips_df,
)
from tests.compare import assert_rows
from tripflow.operators import anomalies, dashboard, quality, series, smoothing
from tripflow.schemas import DAILY, DATE, FLEET


@pytest.fixture
def ten_days(spark):
    """Return rows for Saturday 2 to Monday 11 January 2021: three ISO weeks in two ISO years."""
    return create_df(
        spark,
        [(day(1 + n), *make_daily_metrics(100.0 * n)) for n in range(1, 11)],
        DAILY,
    )


def collect_column(df, col_name):
    return [row[col_name] for row in df.orderBy(DATE).collect()]


def test_fact_metrics_over_ten_days(ten_days):
    metrics_df = series.build_fact_metrics(ten_days)
    assert collect_column(metrics_df, "day_of_week") == [7, 1, 2, 3, 4, 5, 6, 7, 1, 2]
    assert collect_column(metrics_df, "revenue_diff_day") == [None] + [100] * 9
    expected_rolling_avg = [100, 150, 200, 250, 300, 350, 400, 500, 600, 700]
    assert collect_column(metrics_df, "rolling_avg_7d_revenue") == expected_rolling_avg
    assert collect_column(metrics_df, "revenue_z_score")[::9] == pytest.approx(
        [-1.4863, 1.4863], abs=1e-4
    )
    assert collect_column(metrics_df, "weekly_revenue") == [300] * 2 + [4200] * 7 + [
        1000
    ]
    expected_growth = [None, 0, 13, 0, 0, 0, 0, 0, 0, pytest.approx(-0.7619, abs=1e-4)]
    assert collect_column(metrics_df, "weekly_revenue_growth") == expected_growth


def test_weekly_growth_over_ten_days(ten_days):
    expected = [
        (2020, 53, 2, 300.0, None),
        (2021, 1, 7, 4200.0, 13.0),
        (2021, 2, 1, 1000.0, -16 / 21),
    ]
    assert_rows(series.compute_weekly_growth(ten_days), expected)


def test_date_filter_does_not_change_trend_values(ten_days):
    trend_df = dashboard.compute_revenue_trend(
        ten_days, dashboard.DateRange(day(11), day(11))
    )
    assert_rows(trend_df, [(day(11), 1000.0, 100.0, 700.0)])


def test_z_score_is_null_for_constant_and_single_day_series(spark):
    metrics_df = series.build_fact_metrics(
        create_series_df(spark, {1: [0.1] * 7, 2: [5.0]}), [FLEET]
    )
    assert set(collect_column(metrics_df, "revenue_z_score")) == {None}


@pytest.mark.parametrize(
    ("age", "status"), [(3650, "pass"), (3651, "warn"), (5001, "error")]
)
def test_freshness_status_changes_only_above_threshold(ten_days, age, status):
    as_of = day(11) + timedelta(days=age)
    assert_rows(
        quality.compute_freshness(ten_days, [as_of]), [(as_of, day(11), age, status)]
    )


def test_empty_table_fails_freshness_check(ten_days):
    as_of = date(2026, 1, 1)
    assert_rows(
        quality.compute_freshness(ten_days.limit(0), [as_of]),
        [(as_of, None, None, "error")],
    )


def test_smoothing_forward_fills_nulls_within_each_fleet(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    revenues_by_fleet = dict.fromkeys(range(40), [None, 8.0, None, 16.0]) | {
        99: [0.1] * 900
    }
    smoothed_df = smoothing.smooth_revenue(
        create_series_df(spark, revenues_by_fleet), [FLEET]
    )
    expected = [
        (day(n), value) for n, value in enumerate([None, 8.0, 8.0, 10.0], start=1)
    ]
    assert_rows(
        smoothed_df.filter("fleet_id < 99").select(DATE, "smoothed_revenue"),
        expected * 40,
    )
    assert set(
        collect_column(smoothed_df.filter("fleet_id = 99"), "smoothed_revenue")
    ) == {0.1}


def test_sigma_clipping_iterates_until_all_masked_outliers_are_found(spark):
    outliers = [100.0**power for power in range(1, 31)]
    daily_df = create_series_df(spark, {1: [1.0] * 20 + outliers, 2: [3.0]})
    anomalies_df = anomalies.detect_sigma_clipped_anomalies(daily_df, [FLEET])
    assert_rows(
        anomalies_df.select("total_revenue", "round_no"),
        zip(outliers, range(30, 0, -1)),
    )


def test_low_revenue_anomaly_is_attributed_to_zones_without_trips(spark):
    fare_by_zone = {zone: 10.0 * zone for zone in range(1, 21)}
    trips = [
        trip(f"{day(day_num)} 08:00", pulocationid=zone, total_amount=fare)
        for day_num in range(1, 11)
        for zone, fare in fare_by_zone.items()
        if day_num < 10 or zone in (1, 19)
    ]
    attribution_df = anomalies.explain_anomalies_by_zone(
        create_trips_df(spark, trips), count=3
    )
    expected = [(day(10), 20, -180.0), (day(10), 18, -162.0), (day(10), 17, -153.0)]
    assert_rows(attribution_df.select(DATE, "pulocationid", "excess_revenue"), expected)
