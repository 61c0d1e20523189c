"""Single-pass approximate aggregations that shuffle mergeable sketches instead of rows.

Each task builds one sketch per group. Sketches are merged in two stages, starting with batches of
adjacent partitions, so that no single task receives all of a group's sketches.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^13 registers give a standard error of 1.2% in a distinct count.
_HLL_LG_K = 13
# 2^15 retained hashes give a standard error of at most 0.004 in Jaccard similarity.
_THETA_LG_K = 15
# This many counters keep the frequency error below 0.1% of the row count.
_MAX_ITEMS_TRACKED = 3000
# This many values per level give a worst-case quantile rank error of about 0.1%.
_KLL_K = 4096
_TASKS_PER_MERGE = 1000


def approx_distinct_cube(
    df: DataFrame, dimensions: Sequence[str], value_col: str
) -> DataFrame:
    """Return a distinct count ``estimate`` for each combination of dimensions and all subtotals.

    Subtotals merge the finest-grained sketches, so the cube does not expand the input rows.
    """
    partial_sketches = _build_partial_sketches(
        df, dimensions, F.hll_sketch_agg(value_col, _HLL_LG_K).alias("sketch")
    )
    return partial_sketches.cube(*dimensions).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate")
    )


def overlap_matrix(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Estimate the Jaccard ``overlap`` between each group and every ``other`` that sorts after it.

    Joins one bounded-size sketch per group rather than individual members. The matrix is split
    into about one square block per core, and each sketch is replicated to the blocks in its row
    and column.
    """
    partial_sketches = _build_partial_sketches(
        df, [group_col], F.theta_sketch_agg(member_col, _THETA_LG_K).alias("sketch")
    )
    sketches = partial_sketches.groupBy(group_col).agg(
        F.theta_union_agg("sketch", _THETA_LG_K).alias("sketch")
    )
    grid_size = math.isqrt(df.sparkSession.sparkContext.defaultParallelism) + 1
    hash_index = F.pmod(F.hash(group_col), F.lit(grid_size))
    all_indices = F.explode(F.lit(list(range(grid_size))))

    def replicate_to_blocks(hashed_axis: str, replicated_axis: str) -> DataFrame:
        replicated_df = sketches.select(
            group_col,
            "sketch",
            F.theta_sketch_estimate("sketch").alias("size"),
            hash_index.alias(hashed_axis),
            all_indices.alias(replicated_axis),
        )
        return replicated_df.repartition(grid_size * grid_size, "row", "column")

    other_sketches = replicate_to_blocks("column", "row").withColumnsRenamed(
        {group_col: "other", "sketch": "other_sketch", "size": "other_size"}
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "other_sketch")
    )
    union_size = F.col("size") + F.col("other_size") - F.col("both")
    return (
        replicate_to_blocks("row", "column")
        .join(other_sketches, ["row", "column"])
        .filter(F.col(group_col) < F.col("other"))
        .withColumn("both", F.least(intersection_size, "size", "other_size"))
        .select(group_col, "other", (F.col("both") / union_size).alias("overlap"))
    )


def approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate ``quantile`` and exact ``value_count`` per group and ``pct``.

    ``value`` must be a non-null bigint. Each quantile is a value observed in the group.
    """
    merged_sketch = F.kll_merge_agg_bigint("sketch", _KLL_K)
    quantiles = F.kll_sketch_get_quantile_bigint(
        merged_sketch, F.lit([pct / 100 for pct in percentiles])
    )
    return (
        _build_partial_sketches(
            df, group_cols, F.kll_sketch_agg_bigint(value, _KLL_K).alias("sketch")
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("_rows").alias("value_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("by_pct"),
        )
        .select(
            *group_cols, "value_count", F.explode("by_pct").alias("pct", "quantile")
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values in each string column estimated to occur in at least ``min_share`` of rows.

    Null counts as a value.
    """
    # Prefix non-null values so that the empty string can represent null.
    encoded_cols = (
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias(name)
        for name in columns
    )
    max_items = F.lit(_MAX_ITEMS_TRACKED)
    sketch_exprs = (
        F.call_function("approx_top_k_accumulate", F.col(name), max_items).alias(name)
        for name in columns
    )
    partial_sketches = _build_partial_sketches(
        df.select(*encoded_cols), [], *sketch_exprs
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), max_items)
    return (
        partial_sketches.unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("_rows"),
            F.call_function("approx_top_k_estimate", merged_sketch, max_items).alias(
                "counters"
            ),
        )
        .select("column_name", "_rows", F.inline("counters"))
        .filter(F.col("count") >= F.col("_rows") * min_share)
        .select(
            "column_name",
            F.when(F.col("item") != "", F.substr("item", F.lit(2))).alias("raw_value"),
            F.col("count").alias("estimated_rows"),
        )
    )


def _build_partial_sketches(
    df: DataFrame, group_cols: Sequence[str], *sketch_exprs: Column
) -> DataFrame:
    """Aggregate sketches and a ``_rows`` count per group and batch of adjacent partitions."""
    return (
        df.withColumn("_run", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE))
        .groupBy(*group_cols, "_run")
        .agg(F.count("*").alias("_rows"), *sketch_exprs)
    )
