"""Tests for reports on small inputs with hand-calculated results. Day 1 is a Friday."""

from datetime import date

import pytest

from tests.builders import day, make_daily_metrics, in_month, trip
from tests.compare import assert_rows
from tests.odd_data import write_tables
from tripflow.queries.catalog import get_all_queries
from tripflow.sources.inputs import INPUT_TABLES

NAN = float("nan")


def make_trip_on_day(day_num, amount, **overrides):
    return trip(f"{day(day_num)} 08:00", total_amount=amount, **overrides)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given trips and other tables given as tuples."""

    def run_query(name, trips=(), **other_tables):
        tables = {
            table: [dict(zip(INPUT_TABLES[table], row)) for row in rows]
            for table, rows in other_tables.items()
        }
        tables["trip_records"] = [
            {"row_seq": row_seq, **row} for row_seq, row in enumerate(trips)
        ]
        return get_all_queries()[name](spark, write_tables(tmp_path, tables))

    return run_query


def test_scorecard_computes_ratios_from_totals_over_inclusive_ranges(report):
    trips = [
        make_trip_on_day(31, 6.0, vendorid=None, passenger_count=0),
        make_trip_on_day(90, NAN, passenger_count=3),
    ]
    trips += [make_trip_on_day(365, 10.0), make_trip_on_day(0, 4.0), trip(at=None)]
    expected = [
        ("month", 1, 0, 0, 6.0, None, None, None),
        ("quarter", 2, 1, 3, 6.0, 6.0, 3.0, 2.0),
        ("year", 3, 2, 4, 16.0, 8.0, 2.0, 4.0),
        ("all", 4, 3, 5, 20.0, 20 / 3, 5 / 3, 4.0),
    ]
    assert_rows(report("kpi_scorecard", trips), expected)


def test_weekday_seasonality_weights_days_equally(report):
    trips = [
        make_trip_on_day(1, 10.0),
        make_trip_on_day(1, 20.0),
        make_trip_on_day(8, None, vendorid=None),
        make_trip_on_day(3, 60.0),
    ]
    assert_rows(
        report("weekday_seasonality", trips),
        [(6, 2, 15.0, 1.0, 0.5), (1, 1, 60.0, 1.0, 2.0)],
    )


def test_weekday_index_is_null_when_revenue_sums_to_zero(report):
    result_df = report(
        "weekday_seasonality", [make_trip_on_day(1, 0.3), make_trip_on_day(2, -0.3)]
    )
    assert_rows(result_df.select("revenue_index"), [(None,), (None,)])


def test_stage_row_counts_decrease_from_raw_to_gold(report):
    trips = [trip(), trip(), trip(extra=None), trip(extra=NAN), trip(at=None)]
    trips += [
        trip(fare_amount=0.0),
        trip(trip_distance=NAN),
        in_month("2021-02", extra=None),
    ]
    expected = [
        ("2021-01", 7, 5, 4, 3, 1, 3, False),
        ("2021-02", 1, 1, 1, 1, 1, 0, True),
    ]
    assert_rows(report("stage_row_counts", trips), expected)


def test_reconciliation_uses_max_warehouse_row_with_half_cent_tolerance(report):
    warehouse_rows = [
        (day(1), *make_daily_metrics(5.004)),
        (day(1), *make_daily_metrics(NAN)),
        (day(2), *make_daily_metrics(None)),
    ]
    warehouse_rows += [
        (day(4), *make_daily_metrics(1.0)),
        (None, *make_daily_metrics(1.0)),
    ]
    expected = [
        (day(1), 1, 5.0, 2, 1, 5.004, "equal"),
        (day(2), 1, 0.0, 1, 1, None, "differs"),
        (day(3), 0, 2.0, 0, None, None, "lake_only"),
        (day(4), None, None, 1, 1, 1.0, "warehouse_only"),
    ]
    trips = [
        make_trip_on_day(1, 5.0),
        make_trip_on_day(2, None),
        make_trip_on_day(3, 2.0, vendorid=None),
    ]
    assert_rows(
        report("warehouse_reconciliation", trips, daily_warehouse=warehouse_rows),
        expected,
    )


def test_sync_preview_evaluates_each_load_independently(report):
    warehouse_rows = [
        (1, trip_date, *make_daily_metrics(revenue))
        for trip_date, revenue in [
            (day(1), None),
            (day(1), 2.0),
            (day(2), 2.0),
            (None, 2.0),
        ]
    ]
    load_revenues = [
        (1, day(1), NAN),
        (1, day(5), 1.0),
        (2, day(2), 2.0),
        (2, day(2), 3.0),
        (2, None, 2.0),
    ]
    load_rows = [
        (1, load_no, trip_date, *make_daily_metrics(revenue))
        for load_no, trip_date, revenue in load_revenues
    ]
    load_rows += [(9, 1, day(1), *make_daily_metrics(1.0))] * 2
    expected = [
        (1, 1, 1, 2, 1, 1, False),
        (1, 2, 1, 1, 1, 0, True),
        (9, 1, 2, 0, 0, 0, False),
    ]
    assert_rows(
        report(
            "fleet_sync_preview", fleet_warehouse=warehouse_rows, fleet_loads=load_rows
        ),
        expected,
    )


def test_longest_gap_tie_is_broken_by_earliest_date(report):
    dates_by_fleet = {
        1: [day(n) for n in (1, 1, 3, 6, 9)],
        2: [None],
        3: [date(2016, 1, 3)],
    }
    warehouse_rows = [
        (fleet, trip_date, *make_daily_metrics(1.0))
        for fleet, dates in dates_by_fleet.items()
        for trip_date in dates
    ]
    expected = [
        (1, 4, day(9), 1818, "pass", 3, 5, 2, day(4)),
        (2, 0, None, None, "error", 0, 0, 0, None),
        (3, 1, date(2016, 1, 3), 3651, "warn", 0, 0, 0, None),
    ]
    assert_rows(
        report("fleet_freshness_and_gaps", fleet_warehouse=warehouse_rows), expected
    )


def test_weekday_anomalies_require_five_samples_and_nonzero_dispersion(report):
    friday_revenues = {
        1: [8.0, 9.0, 10.0, 11.0, 12.0, 25.5],
        2: [1.0, 2.0, 3.0, 99.0, None],
        3: [5.0] * 4 + [99.0],
    }
    warehouse_rows = [
        (fleet, day(1 + 7 * week), *make_daily_metrics(revenue))
        for fleet, revenues in friday_revenues.items()
        for week, revenue in enumerate(revenues)
    ]
    expected = [(1, day(36), 6, 25.5, 10.5, 6.745)]
    assert_rows(
        report("fleet_weekday_anomalies", fleet_warehouse=warehouse_rows), expected
    )


def test_outlier_does_not_shift_weekly_level_or_weekday_effect(report):
    baseline = {
        day(monday + weekday): (level, level + effect)
        for monday, level in ((4, 10.0), (11, 20.0), (25, 30.0))
        for weekday, effect in enumerate((-1.0, 0.0, 4.0))
    }
    revenue_by_date = {
        trip_date: revenue for trip_date, (_, revenue) in baseline.items()
    } | {day(13): 500.0, day(14): None}
    warehouse_rows = [
        (1, trip_date, *make_daily_metrics(revenue))
        for trip_date, revenue in revenue_by_date.items()
    ]
    expected = [
        (1, trip_date, revenue_by_date[trip_date], *baseline[trip_date])
        for trip_date in baseline
    ]
    assert_rows(
        report("fleet_seasonal_decomposition", fleet_warehouse=warehouse_rows), expected
    )


def test_zone_trend_window_uses_calendar_days(report):
    trips = [
        make_trip_on_day(1, 7.0),
        make_trip_on_day(2, 14.0),
        make_trip_on_day(8, None),
        make_trip_on_day(8, 1.0, pulocationid=None),
    ]
    expected = [(7, day(1), 7.0, 0.0, 0.0, 1.0, 1), (7, day(2), 14.0, 7.0, 0.0, 3.0, 2)]
    assert_rows(
        report("zone_calendar_trend", trips),
        [*expected, (7, day(8), 0.0, 0.0, 7.0, 2.0, 2)],
    )


def test_zone_growth_is_null_when_base_month_is_missing_or_near_zero(report):
    revenue_by_month = {
        "2020-01": 10.0,
        "2020-02": 0.004,
        "2020-12": 40.0,
        "2021-01": 20.0,
        "2021-02": 30.0,
    }
    result_df = report(
        "zone_month_growth",
        [
            in_month(month, total_amount=revenue)
            for month, revenue in revenue_by_month.items()
        ],
    )
    expected = [
        (date(2020, 1, 1), None, None, 10.0),
        (date(2020, 2, 1), -0.9996, None, 10.004),
        (date(2020, 12, 1), None, None, 50.004),
        (date(2021, 1, 1), -0.5, 1.0, 20.0),
        (date(2021, 2, 1), 0.5, None, 50.0),
    ]
    assert_rows(
        result_df.drop("pulocationid", "total_trips", "total_revenue"), expected
    )


def test_routes_tied_on_rounded_revenue_are_ranked_by_zone_id(report):
    trips = [make_trip_on_day(1, 5.0, dolocationid=zone) for zone in range(1, 11)]
    trips += [
        make_trip_on_day(2, 5.004, dolocationid=11),
        make_trip_on_day(3, 44.996, dolocationid=None),
        make_trip_on_day(4, 0.0),
    ]
    expected = [
        (2020, 53, zone, zone, "Mill" if zone == 7 else None, 0.05)
        for zone in range(1, 11)
    ]
    result_df = report(
        "top_routes_by_week", trips, zone_lookup=[(7, "North", "Mill", None)]
    )
    assert_rows(
        result_df.drop("pulocationid", "pickup_zone", "total_trips", "total_revenue"),
        [*expected, (2021, 1, 1, 8, None, None)],
    )


def test_cube_distinguishes_null_borough_from_borough_rollup(report):
    trips = [
        make_trip_on_day(1, 6.0, passenger_count=2),
        make_trip_on_day(1, 4.0, pulocationid=9, vendorid=None, passenger_count=0),
    ]
    cube_df = report(
        "dashboard_kpi_cube", trips, zone_lookup=[(7, "North", "Mill", None)]
    )
    by_borough = [(0, "North", 1, 2, 6.0, 6.0, 3.0), (0, None, 0, 0, 4.0, None, None)]
    expected = [
        (borough_bit + date_bit + payment_bit, trip_date, borough, payment, *totals)
        for borough_bit, borough, *totals in [
            *by_borough,
            (2, None, 1, 2, 10.0, 10.0, 5.0),
        ]
        for date_bit, trip_date in ((0, day(1)), (4, None))
        for payment_bit, payment in ((0, 1), (1, None))
    ]
    assert_rows(cube_df, expected)


def test_hourly_profile_averages_over_all_dates_with_same_weekday(report):
    trips = [
        trip("2021-03-14 02:30"),
        trip("2021-03-21 23:59", vendorid=None, total_amount=4.0),
    ]
    profile_df = report("hourly_weekday_profile", trips)
    assert_rows(
        profile_df.filter("total_revenue > 0"),
        [(1, 2, 2, 1, 12.0, 0.5, 6.0), (1, 23, 2, 0, 4.0, 0.0, 2.0)],
    )
    zero_revenue_df = (
        profile_df.filter("total_revenue = 0")
        .groupBy("day_count", "avg_revenue")
        .count()
    )
    assert_rows(zero_revenue_df, [(2, 0.0, 22), (0, None, 144)])
