"""Rates, shares and exact quantiles, computed from aggregated counts rather than raw rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.operators.joins import skew_aware_join

# Amounts are binned on a log scale, giving a relative bin width of 0.1%.
_BINS_PER_LOG_UNIT = 1000


def count_matches_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    condition: Column,
    total_col: str,
    matches_col: str,
) -> DataFrame:
    """Count all rows (``total_col``) and rows meeting the condition (``matches_col``) per group."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias(total_col), F.count_if(condition).alias(matches_col)
    )


def mean_aggregates(*columns: str) -> list[Column]:
    """Return an unrounded mean expression for each column, aliased as ``mean_<column>``."""
    return [F.avg(F.col(name).cast("double")).alias(f"mean_{name}") for name in columns]


def group_total(count_col: str, group_cols: Sequence[str] = ()) -> Column:
    """Sum a count column over a per-group window. Intended for aggregated data, not raw rows."""
    return F.sum(count_col).over(Window.partitionBy(*group_cols))


def discrete_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute per-group ``row_count``, ``mean`` and exact quantiles of integers such as day counts.

    A quantile is the smallest value whose cumulative frequency reaches the given percentage.
    It is computed from a histogram, so a group of any size needs only one row per distinct value.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_rows"))
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    cumulative_df = histogram.withColumns(
        {
            "_reached": F.sum("_rows").over(window),
            "_total": group_total("_rows", group_cols),
        }
    )
    cumulative_count = F.col("_reached")
    total_count = F.col("_total")
    quantiles = (
        F.min(
            F.when(cumulative_count * 100 >= total_count * percentile, F.col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("_rows").alias("row_count"),
        (F.sum(F.col("_rows") * F.col(value_col)) / F.sum("_rows")).alias("mean"),
        *quantiles,
    )


def amount_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact per-group quantiles of non-null, high-cardinality amounts.

    Quantiles are defined as in ``discrete_quantiles``. A histogram with thousands of bins locates
    each quantile's bin, and only the values in that bin are sorted. ``df`` is read twice.
    """
    amount, count = F.col(value_col), F.col("count")
    bin_index = F.signum(amount) * F.floor(F.log1p(F.abs(amount)) * _BINS_PER_LOG_UNIT)
    binned_df = df.withColumn("_bin", bin_index.cast("int"))
    preceding_count = (
        F.sum(count).over(Window.partitionBy(*group_cols).orderBy("_bin")) - count
    )
    # The quantile's target rank within the bin, scaled by 100.
    rank_in_bin = F.col("_total") * F.col("_percent") - 100 * F.col("_before")
    quantile_bins = (
        binned_df.groupBy(*group_cols, "_bin")
        .count()
        .withColumns(
            {"_before": preceding_count, "_total": group_total("count", group_cols)}
        )
        .withColumn("_percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .filter((rank_in_bin > 0) & (rank_in_bin <= 100 * count))
        .select(*group_cols, "_bin", "_percent", rank_in_bin.alias("_needed"))
    )
    value_counts = binned_df.groupBy(*group_cols, "_bin", value_col).count()
    cumulative_count = F.sum(count).over(
        Window.partitionBy(*group_cols, "_percent").orderBy(value_col)
    )
    quantiles = (
        F.min(F.when(F.col("_percent") == percentile, amount)).alias(name)
        for name, percentile in percentiles.items()
    )
    return (
        skew_aware_join(value_counts, quantile_bins, [*group_cols, "_bin"], "inner")
        .withColumn("_is_reached", 100 * cumulative_count >= F.col("_needed"))
        .filter("_is_reached")
        .groupBy(*group_cols)
        .agg(*quantiles)
    )
