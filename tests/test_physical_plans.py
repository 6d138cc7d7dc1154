"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from tests.builders import in_month, create_trips_df
from tests.compare import get_physical_plan
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.series import build_fact_metrics
from tripflow.queries.catalog import get_all_queries
from tripflow.queries.common import read_fleet_series, read_raw_trips
from tripflow.schemas import FLEET, PICKUP


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "stage_row_counts",
        "trip_not_null_checks",
        "cross_month_duplicates",
        "late_rows_report",
        "gold_variants_comparison",
        "kpi_scorecard",
        "weekday_seasonality",
        "hourly_weekday_profile",
        "revenue_anomalies",
        "zone_calendar_trend",
        "zone_month_growth",
    ],
)
def test_reports_scan_trips_once_and_stay_in_jvm(spark, data_dir, name):
    plan = get_physical_plan(get_all_queries()[name](spark, data_dir))
    assert count_nodes(plan, "Scan parquet") == 1
    assert "partial_" in plan
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_revenue_trend_prunes_scan_to_two_columns(spark, data_dir):
    plan = get_physical_plan(get_all_queries()["revenue_trend"](spark, data_dir))
    assert f"ReadSchema: struct<{PICKUP}:timestamp_ntz,total_amount:double>" in plan


def test_clean_trips_pushes_down_filters_and_shuffles_once(spark, data_dir):
    plan = get_physical_plan(clean_trips(read_raw_trips(spark, data_dir)))
    assert (
        "GreaterThan(trip_distance,0.0)" in plan
        and "GreaterThan(fare_amount,0.0)" in plan
    )
    assert count_nodes(plan, "Exchange") == 1


def test_fleet_metric_windows_share_one_shuffle(spark, data_dir):
    daily_df = read_fleet_series(spark, data_dir)
    shuffle_counts = [
        count_nodes(get_physical_plan(df), "Exchange")
        for df in (daily_df, build_fact_metrics(daily_df, [FLEET]))
    ]
    assert shuffle_counts == [1, 2]


def test_month_head_rows_pushes_down_cutoff_filters(spark, data_dir):
    assert "LessThanOrEqual(row_seq," in get_physical_plan(
        get_all_queries()["month_head_rows"](spark, data_dir)
    )


def test_single_month_read_uses_partition_pruning(spark, lake):
    bronze = lake["bronze/trips"]
    bronze.write(create_trips_df(spark, [in_month("2021-01"), in_month("2021-02")]))
    assert re.search(
        r"PartitionFilters: .*= 2021-02", get_physical_plan(bronze.read(["2021-02"]))
    )
