"""Unsupervised anomaly detection for trips.

The model is a set of conditional histograms called factors: distance, duration given distance,
fare given distance, and so on. A long trip with a proportionate fare is therefore only mildly
anomalous, whereas a common fare and a common distance can still be a rare combination.
Missing values do not contribute to the score; the not-null audit reports them.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.numeric import nan_to_null
from tripflow.functions.trips import trip_minutes
from tripflow.learning.regression import log_bin
from tripflow.operators.joins import lookup_join
from tripflow.schemas import MONTH, PICKUP

# Factor name -> (binned feature to score, binned feature to condition on).
FACTORS = {
    "distance": ("miles", None),
    "duration_for_distance": ("minutes", "miles"),
    "fare_for_distance": ("fare", "miles"),
    "tip_for_fare": ("tip", "fare"),
    "total_for_fare": ("total", "fare"),
    "pickup_zone": ("origin", None),
    "dropoff_zone": ("destination", None),
    "hour_for_zone": ("hour", "origin"),
}

# Categorical features are unordered, so distance from the mode does not apply.
_CATEGORICAL_FEATURES = ("origin", "destination", "hour")
_NEGATIVE_BIN, _ZERO_BIN = 0, 1
_CELL_KEYS = ("given", "value")


def fit_anomaly_model(trips_df: DataFrame) -> DataFrame:
    """Build all histograms in one scan, with a ``surprise`` score per ``(factor, given, value)``.

    The score is -log2 of the share of trips that are at least as rare, plus, for numeric
    features, the distance in bins from the mode. The mode therefore scores 0.
    """
    cells = (
        F.struct(F.lit(factor_id).alias("factor"), *_histogram_cell(*feature_cols))
        for factor_id, feature_cols in enumerate(FACTORS.values())
    )
    observations_df = (
        _with_bins(trips_df).select(F.inline(F.array(*cells))).dropna(subset="value")
    )
    counts_df = observations_df.groupBy("factor", *_CELL_KEYS).count()

    histogram_window = Window.partitionBy("factor", "given")
    cumulative_count = F.sum("count").over(histogram_window.orderBy("count"))
    rarity = F.log2(F.sum("count").over(histogram_window) / cumulative_count)

    mode_bin = F.max_by("value", F.struct("count", "value")).over(histogram_window)
    is_numeric = F.get(
        F.lit(
            [feature not in _CATEGORICAL_FEATURES for feature, _ in FACTORS.values()]
        ),
        "factor",
    )
    mode_distance = F.when(is_numeric, F.abs(F.col("value") - mode_bin)).otherwise(0)
    return counts_df.select(
        "factor", *_CELL_KEYS, (rarity + mode_distance).alias("surprise")
    )


def score_trips(trips_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Compute each trip's ``anomaly_score`` and its top contributing factor, ``main_reason``.

    The score is the L2 norm of the factor scores, so one extreme value outweighs several
    slightly rare ones. ``model_df`` is the materialized output of :func:`fit_anomaly_model`.
    Cells not seen in training get the model's maximum score.
    """
    max_score = model_df.agg(F.max("surprise")).first()[0] or 0.0
    scored_df = _with_bins(trips_df)
    score = F.when(F.col("value").isNull(), 0.0).otherwise(
        F.coalesce("surprise", F.lit(max_score))
    )
    for factor_id, (name, feature_cols) in enumerate(FACTORS.items()):
        histogram_df = model_df.filter(F.col("factor") == factor_id).drop("factor")
        scored_df = scored_df.select("*", *_histogram_cell(*feature_cols))
        scored_df = lookup_join(
            scored_df, histogram_df, _CELL_KEYS, "left", nulls_match=True, stored=True
        )
        scored_df = scored_df.withColumn(name, score).drop(*_CELL_KEYS, "surprise")
    top_factor_score = F.greatest(*FACTORS)
    top_factor = F.coalesce(
        *(F.when(F.col(name) == top_factor_score, name) for name in FACTORS)
    )
    squared_scores = (F.col(name) * F.col(name) for name in FACTORS)
    return scored_df.select(
        "row_seq",
        MONTH,
        F.sqrt(reduce(operator.add, squared_scores)).alias("anomaly_score"),
        top_factor.alias("main_reason"),
        top_factor_score.alias("main_reason_score"),
    )


def _with_bins(trips_df: DataFrame) -> DataFrame:
    bins = {
        "miles": _magnitude_bin(F.col("trip_distance")),
        "minutes": _magnitude_bin(trip_minutes()),
        "fare": _magnitude_bin(F.col("fare_amount")),
        # Cash tips are not recorded, so treat a zero tip as missing.
        "tip": _magnitude_bin(F.nullif("tip_amount", F.lit(0.0))),
        "total": _magnitude_bin(F.col("total_amount")),
        "origin": F.col("pulocationid"),
        "destination": F.col("dolocationid"),
        "hour": F.hour(PICKUP),
    }
    return trips_df.select(
        "row_seq", MONTH, *(value.alias(name) for name, value in bins.items())
    )


def _histogram_cell(value_col: str, condition_col: str | None) -> list[Column]:
    """Return a factor's cell key columns. Trips with a null conditioning value share a histogram."""
    keys = (F.col(condition_col) if condition_col else F.lit(None), F.col(value_col))
    return [key.cast("bigint").alias(name) for name, key in zip(_CELL_KEYS, keys)]


def _magnitude_bin(value: Column) -> Column:
    """Bin on a log scale, two bins per doubling, reserving the lowest two for negatives and zero."""
    value = nan_to_null(value)
    return (
        F.when(value < 0, _NEGATIVE_BIN)
        .when(value == 0, _ZERO_BIN)
        .when(value > 0, _ZERO_BIN + 1 + log_bin(value, 2, 0.125, 2.0**20))
    )
