"""Time series analysis, anomaly detection and ML queries on fleet revenue and trips."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.learning import demand, durations, fares, forecast, surprise
from tripflow.operators import anomalies, smoothing
from tripflow.queries import sql_parts as sql
from tripflow.queries.common import read_fleet_series, read_raw_trips
from tripflow.schemas import FLEET
from tripflow.scratch import checkpoint

log = logging.getLogger(__name__)

TRAIN_BEFORE = date(2022, 1, 1)


def fleet_weekday_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with anomalous revenue for their fleet and day of week."""
    return anomalies.detect_weekday_anomalies(
        read_fleet_series(spark, data_dir), [FLEET]
    )


FLEET_WEEKDAY_ANOMALIES_SQL = f"""
WITH {sql.FLEET_DAYS},
centred AS (
    SELECT fleet_id, pickup_date, dayofweek(pickup_date) + 1 AS day_of_week, total_revenue,
        median(total_revenue) OVER (PARTITION BY fleet_id, dayofweek(pickup_date)) AS median_revenue
    FROM fleet_days WHERE total_revenue IS NOT NULL)
SELECT *, 0.6745 * (total_revenue - median_revenue)
    / nullif(median(abs(total_revenue - median_revenue)) OVER peers, 0) AS robust_score
FROM centred WINDOW peers AS (PARTITION BY fleet_id, day_of_week)
QUALIFY count(*) OVER peers >= 5 AND abs(robust_score) > 3.5
"""


def fleet_clipped_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each fleet's outlier days by sigma clipping, including those masked by larger ones."""
    return anomalies.detect_sigma_clipped_anomalies(
        read_fleet_series(spark, data_dir), [FLEET]
    )


FLEET_CLIPPED_ANOMALIES_SQL = f"""
WITH RECURSIVE {sql.FLEET_DAYS},
scored(fleet_id, pickup_date, total_revenue, round_no, revenue_z_score, goes_on) AS (
    SELECT fleet_id, pickup_date, total_revenue, 0::BIGINT, 0::DOUBLE, true
    FROM fleet_days WHERE total_revenue IS NOT NULL
    UNION ALL
    SELECT *, max(abs(score)) OVER (PARTITION BY fleet_id) > 3 FROM (
        SELECT fleet_id, pickup_date, total_revenue, round_no + 1,
            (total_revenue - avg(total_revenue) OVER fleet)
                / stddev_samp(total_revenue) OVER fleet AS score
        FROM scored WHERE goes_on AND abs(revenue_z_score) <= 3
        WINDOW fleet AS (PARTITION BY fleet_id)
        QUALIFY min(total_revenue) OVER fleet < max(total_revenue) OVER fleet))
SELECT * EXCLUDE (goes_on) FROM scored WHERE abs(revenue_z_score) > 3
"""


def fleet_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each fleet's daily revenue into a weekly level and day-of-week seasonality."""
    return smoothing.decompose_revenue(read_fleet_series(spark, data_dir), [FLEET])


FLEET_SEASONAL_DECOMPOSITION_SQL = f"""
WITH RECURSIVE {sql.FLEET_DAYS},
polish(fleet_id, pickup_date, total_revenue, week_level, expected_revenue, sweep) AS (
    SELECT fleet_id, pickup_date, total_revenue, 0::DOUBLE, 0::DOUBLE, 0
    FROM fleet_days WHERE total_revenue IS NOT NULL
    UNION ALL
    SELECT fleet_id, pickup_date, total_revenue, week_level + if(sweep % 2 = 0, step, 0),
        expected_revenue + step, sweep + 1
    FROM (
        SELECT *, median(total_revenue - expected_revenue) OVER (PARTITION BY fleet_id,
            if(sweep % 2 = 0, yearweek(pickup_date), dayofweek(pickup_date))) AS step
        FROM polish WHERE sweep < 8))
SELECT * EXCLUDE (sweep) FROM polish WHERE sweep = 8
"""


def fleet_revenue_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each fleet's full revenue history."""
    return smoothing.smooth_revenue(read_fleet_series(spark, data_dir), [FLEET])


FLEET_REVENUE_SMOOTHING_SQL = f"""
WITH {sql.FLEET_DAYS},
histories AS (
    SELECT *, list(total_revenue) FILTER (total_revenue IS NOT NULL)
        OVER (PARTITION BY fleet_id ORDER BY pickup_date) AS so_far
    FROM fleet_days)
SELECT fleet_id, pickup_date, total_revenue,
    list_reduce(so_far, lambda level, revenue: 0.25 * revenue + 0.75 * level) AS smoothed_revenue
FROM histories
"""


def fleet_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on each fleet's last seven days and log the median absolute error."""
    predictions = checkpoint(
        forecast.backtest(read_fleet_series(spark, data_dir), [FLEET])
    )
    log.info("median absolute error: %s", forecast.compute_median_errors(predictions))
    return predictions


def fare_model_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fare model on trips before 2022 and flag later trips with large residuals."""
    return fares.flag_fare_outliers(read_raw_trips(spark, data_dir), TRAIN_BEFORE)


def duration_repair_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model on valid trips before 2022 and predict durations for all others."""
    return durations.impute_durations(read_raw_trips(spark, data_dir), TRAIN_BEFORE)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their time-of-day demand profile."""
    return demand.cluster_zones(
        demand.build_zone_profiles(read_raw_trips(spark, data_dir))
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and explain trip anomaly scores from distance, duration, amounts, zones and hour."""
    trips = read_raw_trips(spark, data_dir)
    return surprise.score_trips(trips, checkpoint(surprise.fit_anomaly_model(trips)))
