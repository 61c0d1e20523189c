"""Feature definitions and scaling helpers shared by the models."""

import warnings
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureSpec:
    """Model inputs: named numeric expressions and categorical column names."""

    numbers: Mapping[str, Column]
    categories: Sequence[str]


@dataclass(frozen=True)
class SummaryStats:
    """Statistics of a column's non-null values. All but ``count`` are None if there are none."""

    count: int
    mean: float | None
    deviation: float | None
    low: float | None
    high: float | None

    @property
    def varies(self) -> bool:
        """Whether there are at least two distinct values."""
        return self.low != self.high

    def standardize(self, value: Column) -> Column:
        """Return the z-score, or 0 if the value is null or the feature is constant."""
        return (
            F.zeroifnull((value - self.mean) / self.deviation)
            if self.varies
            else F.lit(0.0)
        )


def compute_summary_stats(
    df: DataFrame, columns: Iterable[Column]
) -> list[SummaryStats]:
    """Compute summary statistics for each column in a single pass."""
    agg_funcs = (F.count, F.avg, F.stddev_pop, F.min, F.max)
    numeric_cols = (col.cast("double") for col in columns)
    summary = df.agg(
        *(F.struct(*(func(col) for func in agg_funcs)) for col in numeric_cols)
    )
    return [SummaryStats(*stats) for stats in summary.first()]


def warn_if_max_iter_reached(model_name: str, iterations: int, max_iter: int) -> None:
    """Warn if a solver reached its iteration limit, since it may not have converged."""
    if iterations >= max_iter:
        warnings.warn(
            f"{model_name} stopped at its limit of {max_iter} passes", RuntimeWarning, 2
        )


def is_holdout() -> Column:
    """Return whether a customer is in the 20% holdout set, used for evaluation but not training."""
    return F.substring("customer_id", -1, 1).isin("0", "5")


def age_tenure_features() -> dict[str, Column]:
    """Build age and tenure features, clipped so dates off by a century don't dominate the fit."""
    age = clip(F.col("age"), 16, 95)
    return {
        "age": age,
        "distance_from_midlife": F.pow(age - 45, 2),
        "tenure": clip(F.col("tenure"), 0, 50),
    }


def log_money(column: str) -> Column:
    """Log-scale a monetary amount using asinh, which supports zero and negative values."""
    return F.asinh(F.col(column).cast("double") / 1000)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
