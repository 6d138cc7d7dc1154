"""Impute missing, negative or implausible trip durations."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trips import pickup_date, trip_minutes
from tripflow.learning.regression import LinearModel, fit_lad_regression, log_bin
from tripflow.operators.joins import lookup_join
from tripflow.operators.zones import ZONE
from tripflow.schemas import PICKUP
from tripflow.scratch import checkpoint

MAX_MILES = 100.0
MAX_MINUTES = 180.0
MIN_MILES = 0.05
MIN_MINUTES = 0.25

# Pseudo-count that shrinks the effects of hours and zones with few trips toward zero.
PRIOR_TRIPS = 20


@dataclass(frozen=True)
class DurationModel:
    """Regression of log duration on distance, with additive hour and pickup zone effects."""

    curve: LinearModel
    hour_effects: DataFrame
    zone_effects: DataFrame

    def predict(self, trips_df: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Null or unseen zones get a zone effect of zero."""
        df = trips_df.withColumn("hour_slot", _hour_slot())
        df = lookup_join(df, self.hour_effects, ["hour_slot"], "left", stored=True)
        df = lookup_join(df, self.zone_effects, [ZONE], "left", stored=True)
        effects = F.coalesce("hour_effect", F.lit(0.0)) + F.coalesce(
            "zone_effect", F.lit(0.0)
        )
        log_minutes = self.curve.predict(_distance_terms()) + effects
        clamped = F.least(
            F.greatest(log_minutes, F.lit(math.log(MIN_MINUTES))),
            F.lit(math.log(MAX_MINUTES)),
        )
        return df.select(*trips_df.columns, F.exp(clamped).alias("predicted_minutes"))


def is_in_valid_range(value: Column, max_value: float) -> Column:
    """Check that ``0 < value <= max_value``. NaN fails the check."""
    return (value > 0) & (value <= max_value)


def fit_durations(valid_trips_df: DataFrame) -> DurationModel:
    """Fit the distance curve in one scan, then hour and zone effects on its residuals in another."""
    minutes = trip_minutes()
    bins = (
        log_bin(F.col("trip_distance"), 4, MIN_MILES, MAX_MILES),
        log_bin(minutes, 8, MIN_MINUTES, MAX_MINUTES),
    )
    curve = fit_lad_regression(valid_trips_df, _distance_terms(), F.log(minutes), bins)
    residuals_df = checkpoint(
        valid_trips_df.groupBy(_hour_slot().alias("hour_slot"), ZONE).agg(
            F.count("*").alias("trips"),
            F.sum(F.log(minutes) - curve.predict(_distance_terms())).alias("excess"),
        )
    )
    smoothed_count = F.sum("trips") + PRIOR_TRIPS
    hours_df = checkpoint(
        residuals_df.groupBy("hour_slot").agg(
            (F.sum("excess") / smoothed_count).alias("hour_effect")
        )
    )
    zone_residual = F.sum(F.col("excess") - F.col("trips") * F.col("hour_effect"))
    zones = lookup_join(residuals_df, hours_df, ["hour_slot"], stored=True).groupBy(
        ZONE
    )
    zones = checkpoint(zones.agg((zone_residual / smoothed_count).alias("zone_effect")))
    return DurationModel(curve, hours_df, zones)


def impute_durations(trips_df: DataFrame, train_before: date) -> DataFrame:
    """Train on valid trips before ``train_before`` and predict durations for the rest.

    ``row_kind`` is ``repair`` for trips that need imputation, and ``holdout`` for later valid
    trips, which are used to evaluate the model.
    """
    eligible_df = trips_df.filter(
        F.col(PICKUP).isNotNull() & is_in_valid_range(F.col("trip_distance"), MAX_MILES)
    )
    has_valid_duration = is_in_valid_range(trip_minutes(), MAX_MINUTES).eqNullSafe(True)
    is_training_row = has_valid_duration & (pickup_date() < train_before)
    model = fit_durations(eligible_df.filter(is_training_row))
    return model.predict(eligible_df.filter(~is_training_row)).select(
        "row_seq",
        F.when(has_valid_duration, "holdout").otherwise("repair").alias("row_kind"),
        trip_minutes().alias("recorded_minutes"),
        "predicted_minutes",
    )


def _distance_terms() -> tuple[Column, Column]:
    log_miles = F.log(F.greatest("trip_distance", F.lit(MIN_MILES)))
    return log_miles, log_miles * log_miles


def _hour_slot() -> Column:
    """Encode the pickup hour as 0-23 on weekdays and 24-47 on weekends."""
    return F.hour(PICKUP) + F.when(F.weekday(pickup_date()) >= 5, 24).otherwise(0)
