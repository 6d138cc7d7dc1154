"""Predict fares from distance and duration, and flag outliers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import is_finite
from tripflow.functions.trips import pickup_date, trip_minutes
from tripflow.learning.durations import MAX_MILES, MAX_MINUTES, is_in_valid_range
from tripflow.learning.regression import LinearModel, fit_lad_regression, log_bin


def filter_plausible_trips(trips_df: DataFrame) -> DataFrame:
    """Keep trips with a positive, finite fare and an in-range distance and duration."""
    return trips_df.filter(
        (F.col("fare_amount") > 0)
        & is_finite("fare_amount")
        & is_in_valid_range(F.col("trip_distance"), MAX_MILES)
        & is_in_valid_range(trip_minutes(), MAX_MINUTES)
    )


def fit_tariff(train_df: DataFrame) -> LinearModel:
    """Fit a linear fare model with a base fare, a per-mile rate and a per-minute rate."""
    (miles, minutes), fare = _features(), F.col("fare_amount")
    bins = (
        log_bin(miles, 3, 0.25, MAX_MILES),
        log_bin(minutes, 3, 1.0, MAX_MINUTES),
        log_bin(fare, 4, 1.0, 1000.0),
    )
    return fit_lad_regression(train_df, (miles, minutes), fare, bins)


def flag_fare_outliers(
    trips_df: DataFrame, train_before: date, factor: float = 2.0
) -> DataFrame:
    """Train on trips before a date; flag later fares over ``factor`` times off the prediction."""
    plausible_df = filter_plausible_trips(trips_df)
    model = fit_tariff(plausible_df.filter(pickup_date() < train_before))
    fare = F.col("fare_amount")
    predicted = F.col("predicted_fare")
    return (
        plausible_df.filter(pickup_date() >= train_before)
        .select("row_seq", fare, model.predict(_features()).alias("predicted_fare"))
        .withColumn(
            "is_outlier", (fare > predicted * factor) | (fare < predicted / factor)
        )
    )


def _features() -> tuple[Column, Column]:
    return F.col("trip_distance"), trip_minutes()
