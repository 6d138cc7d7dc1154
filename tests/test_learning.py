"""Tests for machine learning models, evaluated on held-out data."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import create_series_df, trip, create_trips_df
from tests.compare import assert_rows
from tripflow.learning import demand, durations, fares, forecast, surprise
from tripflow.queries import learning as queries
from tripflow.queries.common import read_fleet_series
from tripflow.schemas import DATE, FLEET, PICKUP

TRAIN_CUTOFF_DATE = date(2022, 1, 1)


def generate_metered_trips(count, at="2021-05-03 12:00"):
    """Yield trips taking about three minutes per mile, with fare = 3 + 2 * miles + 0.5 * minutes."""
    rng = random.Random(6)
    for _ in range(count):
        miles = rng.uniform(1, 10)
        minutes = 3 * miles * rng.uniform(0.8, 1.25)
        fare = 3 + 2 * miles + 0.5 * minutes
        yield trip(
            at, minutes, trip_distance=miles, fare_amount=fare, total_amount=fare + 2
        )


def test_forecast_covers_last_week_of_each_series_with_enough_history(spark, any_dir):
    daily_revenue = (
        read_fleet_series(spark, any_dir)
        .toPandas()
        .dropna(subset="total_revenue")
        .sort_values(DATE)
    )
    expected = [
        (
            fleet,
            row.pickup_date,
            row.total_revenue,
            float(series.total_revenue[-14:-7].mean()),
        )
        for fleet, series in daily_revenue.groupby(FLEET)
        if len(series) >= 35
        for row in series.tail(7).itertuples()
    ]
    predictions = queries.fleet_revenue_forecast(spark, any_dir)
    assert_rows(predictions.drop("predicted_revenue"), expected)
    assert np.isfinite(predictions.toPandas().predicted_revenue).all()


def test_forecast_beats_previous_week_mean_baseline(spark, data_dir):
    errors = forecast.compute_median_errors(
        queries.fleet_revenue_forecast(spark, data_dir)
    )
    assert errors["model"] <= 0.75 * errors["baseline"]


def test_forecast_ignores_holdout_days_and_outliers(spark):
    week = [10.0, 20.0, 30.0, 40.0, 50.0, 0.0, 70.0]
    history = week * 2 + [9000.0] + week[1:] + week
    series = {1: history + week, 2: history + [1e9] * 7, 3: [0.0] * 35}
    predictions = forecast.backtest(create_series_df(spark, series), [FLEET]).orderBy(
        FLEET, DATE
    )
    assert list(predictions.toPandas().predicted_revenue) == pytest.approx(
        week * 2 + [0.0] * 7
    )


def test_fares_are_predicted_for_exactly_the_valid_holdout_trips(spark, any_dir, trips):
    valid_trips = trips[
        (trips.fare_amount > 0) & trips.has_sound_distance & trips.has_sound_duration
    ]
    scored = queries.fare_model_outliers(spark, any_dir).toPandas()
    assert sorted(scored.row_seq) == sorted(
        valid_trips.row_seq[valid_trips[PICKUP] >= "2022"]
    )
    assert np.isfinite(scored.predicted_fare).all()
    is_inlier = scored.fare_amount.between(
        scored.predicted_fare / 2, scored.predicted_fare * 2
    )
    assert (scored.is_outlier != is_inlier).all()


def test_fare_model_beats_mean_baseline(spark, data_dir):
    scored = queries.fare_model_outliers(spark, data_dir).toPandas()
    baseline_error = (scored.fare_amount - scored.fare_amount.mean()).abs().median()
    assert (
        scored.fare_amount - scored.predicted_fare
    ).abs().median() <= baseline_error / 4


def test_fare_model_fit_ignores_outliers_and_holdout_trips(spark):
    outliers = [trip(fare_amount=4000.0)] * 20
    holdout = [
        trip("2022-01-01 00:00", 10, fare_amount=fare) for fare in [12.0] + [99.0] * 900
    ]
    trips = create_trips_df(spark, [*generate_metered_trips(400), *outliers, *holdout])
    scored = fares.flag_fare_outliers(trips, TRAIN_CUTOFF_DATE)
    rounded = scored.select(
        "fare_amount", F.bround("predicted_fare", 1), "is_outlier"
    ).distinct()
    assert_rows(rounded, [(12.0, 12.0, False), (99.0, 12.0, True)])


def test_durations_are_predicted_for_exactly_the_eligible_non_training_trips(
    spark, any_dir, trips
):
    eligible = trips[trips[PICKUP].notna() & trips.has_sound_distance]
    non_training = eligible[~eligible.has_sound_duration | (eligible[PICKUP] >= "2022")]
    expected_kinds = np.where(
        non_training.has_sound_duration, "holdout", "repair"
    ).tolist()
    predictions = queries.duration_repair_model(spark, any_dir)
    assert_rows(
        predictions.select("row_seq", "row_kind"),
        zip(non_training.row_seq, expected_kinds),
    )
    assert predictions.toPandas().predicted_minutes.between(0.1, 200).all()


def test_duration_model_beats_mean_baseline(spark, data_dir):
    holdout = (
        queries.duration_repair_model(spark, data_dir)
        .where("row_kind = 'holdout'")
        .toPandas()
    )
    baseline_error = (
        (holdout.recorded_minutes - holdout.recorded_minutes.mean()).abs().mean()
    )
    assert (
        holdout.recorded_minutes - holdout.predicted_minutes
    ).abs().mean() <= baseline_error / 2


def test_durations_are_imputed_for_unseen_and_null_zones(spark):
    invalid_trips = [
        trip(minutes=-5, trip_distance=5.0, pulocationid=zone)
        for zone in (7, 999, None)
    ]
    trips = create_trips_df(spark, [*generate_metered_trips(400), *invalid_trips])
    imputed = durations.impute_durations(trips, TRAIN_CUTOFF_DATE)
    assert list(imputed.toPandas().predicted_minutes) == pytest.approx(
        [15.0] * 3, rel=0.05
    )


def test_every_zone_is_assigned_to_its_nearest_centroid(spark, any_dir, trips):
    counts = pd.crosstab(trips.pulocationid, trips[PICKUP].dt.hour)
    counts = counts[counts.sum(axis=1) >= 50]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    zones = (
        queries.zone_demand_clusters(spark, any_dir).orderBy("pulocationid").toPandas()
    )
    assert list(zones.pulocationid) == list(counts.index)
    assert list(zones.row_count) == list(counts.sum(axis=1))
    assert list(zones.peak_hour) == list(counts.idxmax(axis=1))
    assert set(zones.cluster_no) <= {0, 1, 2, 3}

    by_cluster = pd.DataFrame(profiles).groupby(zones.cluster_no)
    assigned_sq_dist = ((profiles - by_cluster.transform("mean").to_numpy()) ** 2).sum(
        axis=1
    )
    nearest_sq_dist = (
        ((profiles[:, None] - by_cluster.mean().to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert list(zones.squared_distance) == pytest.approx(assigned_sq_dist)
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).all()
    if len(zones) >= 50:
        assert (
            assigned_sq_dist.sum()
            <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


@pytest.mark.parametrize("zones", [0, 1, 6])
def test_clustering_with_too_few_distinct_profiles(spark, zones):
    trips = create_trips_df(spark, [trip(pulocationid=zone) for zone in range(zones)])
    clustered = demand.cluster_zones(demand.build_zone_profiles(trips, min_rows=1))
    assert_rows(clustered.select("peak_hour", "squared_distance"), [(8, 0.0)] * zones)


def test_every_trip_gets_a_finite_anomaly_score(spark, any_dir, trips):
    scores = queries.trip_anomaly_scores(spark, any_dir).toPandas()
    assert sorted(scores.row_seq) == sorted(trips.row_seq)
    assert scores.anomaly_score.between(0, 1000).all()


def test_outliers_score_higher_than_valid_long_trips_and_missing_values(spark):
    outliers = [
        trip(trip_distance=90_000.0),
        trip(fare_amount=3000.0),
        trip(minutes=1400),
    ]
    long_trip = trip(
        minutes=60, trip_distance=20.0, fare_amount=73.0, total_amount=75.0
    )
    inliers = [long_trip, trip(fare_amount=None, trip_distance=float("nan"))]
    trips = create_trips_df(
        spark,
        [*outliers, *inliers, *generate_metered_trips(2000, at="2021-01-01 08:00")],
    )
    scores = surprise.score_trips(trips, surprise.fit_anomaly_model(trips))
    top_scores = scores.orderBy(F.desc("anomaly_score")).limit(len(outliers))
    assert_rows(top_scores.select("row_seq"), [(1,), (2,), (3,)])


def test_rare_zones_are_anomalous_regardless_of_zone_id(spark):
    zones = [999, 77 + 1024, -(2**40), *[77] * 1000]
    trips = create_trips_df(spark, [trip(pulocationid=zone) for zone in zones])
    scores = surprise.score_trips(trips, surprise.fit_anomaly_model(trips))
    high_score_counts = (
        scores.where("anomaly_score > 5").groupBy("anomaly_score").count()
    )
    assert_rows(high_score_counts.select("count"), [(3,)])


def test_rare_combinations_of_typical_values_score_highest(spark):
    base_trip = {"at": "2021-05-03 12:00", "minutes": 27, "trip_distance": 9.0}
    base_trip |= {"fare_amount": 34.0, "total_amount": 36.0}
    overrides_by_reason = {
        "duration_for_distance": {"minutes": 4},
        "fare_for_distance": {"fare_amount": 9.0, "total_amount": 11.0},
        "total_for_fare": {"total_amount": 11.0},
        "dropoff_zone": {"dolocationid": 999},
        "hour_for_zone": {"at": "2021-05-03 03:00"},
    }
    anomalies = [
        trip(**base_trip | overrides) for overrides in overrides_by_reason.values()
    ]
    trips = create_trips_df(spark, [*anomalies, *generate_metered_trips(5000)])
    scores = surprise.score_trips(trips, surprise.fit_anomaly_model(trips))
    top_scores = scores.orderBy(F.desc("anomaly_score")).limit(len(overrides_by_reason))
    assert_rows(
        top_scores.select("row_seq", "main_reason"),
        enumerate(overrides_by_reason, start=1),
    )
