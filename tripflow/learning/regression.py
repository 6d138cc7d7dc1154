"""Robust linear regression in one pass over the training rows."""

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_IRLS_ITERATIONS = 40


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and one slope per feature."""

    intercept: float
    slopes: tuple[float, ...]

    def predict(self, features: Sequence[Column]) -> Column:
        """Return the prediction. ``features`` must be in the same order as in training."""
        terms = (
            slope * feature
            for slope, feature in zip(self.slopes, features, strict=True)
        )
        return reduce(operator.add, terms, F.lit(self.intercept))


def log_bin(value: Column, bins_per_doubling: int, low: float, high: float) -> Column:
    """Return a log-scale bin index, clamping values to the range to limit the number of bins."""
    clamped = F.least(F.greatest(value, F.lit(low)), F.lit(high))
    return F.floor(F.log2(clamped / low) * bins_per_doubling).cast("int")


def fit_lad_regression(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    bins: Sequence[Column],
) -> LinearModel:
    """Fit a least absolute deviations (LAD) regression, which is robust to label outliers.

    Iteratively reweighted least squares (IRLS) takes dozens of iterations, so it runs on binned
    data: Spark computes the count and means for each combination of ``bins``, giving a grid
    whose size does not grow with the data. Averaging preserves linear relationships, and
    binning on the label keeps outliers in separate cells.
    """
    means = [
        F.avg(value).alias(f"mean_{index}")
        for index, value in enumerate([label, *features])
    ]
    grid_df = train_df.groupBy(*bins).agg(F.count("*"), *means)
    cells = np.array(sorted(grid_df.collect()), dtype=float)
    if not len(cells):
        log.warning("no rows to learn from; the model predicts 0")
        return LinearModel(0.0, (0.0,) * len(features))
    counts, labels, *feature_means = cells[:, len(bins) :].T
    design = np.column_stack([np.ones(len(cells)), *feature_means])
    min_residual = 1e-3 * np.median(np.abs(labels)) + 1e-9
    residuals = labels - np.median(labels)
    for _ in range(_IRLS_ITERATIONS):
        weighted = (
            design * (counts / np.maximum(np.abs(residuals), min_residual))[:, None]
        )
        coefficients = np.linalg.lstsq(
            weighted.T @ design, weighted.T @ labels, rcond=None
        )[0]
        residuals = labels - design @ coefficients
    return LinearModel(float(coefficients[0]), tuple(coefficients[1:].tolist()))
