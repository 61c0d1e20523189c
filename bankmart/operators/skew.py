"""Utilities for detecting hot keys and mitigating data skew."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.operators.joins import skew_aware_join
from bankmart.sources.storage import stored_bytes

_SAMPLE_FRACTION = 0.01
# Sample counts below this threshold may be sampling noise.
_MIN_SAMPLE_OCCURRENCES = 4
# Keys with fewer rows never overload a task, even if they dominate a small table.
_MIN_HOT_KEY_ROWS = 10_000
_NUM_SALTS = 128
# One task can hold several hash tables over this many narrow rows.
_ROWS_PER_TASK = 400_000
# The equivalent limit in bytes on disk, where a narrow row compresses to a few bytes.
_STORED_BYTES_PER_TASK = 2 << 20


def hot_keys(
    df: DataFrame, key: str, multiplied: bool = False, partitions: int | None = None
) -> list:
    """Return the values of ``key``, including null, with more rows than an average partition.

    With ``multiplied``, each key's row count is squared to model a many-to-many join. Returns at
    most ``partitions`` keys, which defaults to the number of shuffle partitions. Counts are
    estimated from a sample, so use the keys only to choose an execution strategy; correctness
    must not depend on them.
    """
    partitions = partitions or get_shuffle_partitions(df)
    top_counts = (
        df.select(key)
        .sample(fraction=_SAMPLE_FRACTION, seed=1)
        .rollup(key)
        .agg(F.grouping(key).alias("is_total"), F.count("*").alias("sightings"))
        .filter(F.col("sightings") >= _MIN_SAMPLE_OCCURRENCES)
        .orderBy(F.desc("is_total"), F.desc("sightings"))
        .take(partitions + 1)
    )
    if not top_counts:
        return []
    total, *sizes = (row.sightings / _SAMPLE_FRACTION for row in top_counts)
    threshold = max(total / partitions, _MIN_HOT_KEY_ROWS) ** (0.5 if multiplied else 1)
    return [row[key] for row, size in zip(top_counts[1:], sizes) if size >= threshold]


def with_group_aggregates(
    df: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add the named per-key aggregates to each row. Rows with a null key get nulls.

    Non-skewed keys use a window, which takes one shuffle and leaves the rows partitioned by key
    for later steps. Hot keys get their aggregates from a broadcast join to avoid shuffling their
    rows. ``df`` is evaluated several times, so it should be cheap to compute.
    """
    window = Window.partitionBy(key)
    has_key = F.isnotnull(key)
    window_aggs = {
        name: F.when(has_key, expr.over(window)) for name, expr in aggregates.items()
    }
    skewed_keys = hot_keys(df, key)
    if not skewed_keys:
        return df.withColumns(window_aggs)
    is_hot = null_safe_isin(key, skewed_keys)
    hot_df = df.filter(is_hot)
    hot_aggs = hot_df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    non_hot_df = df.filter(~is_hot).withColumns(window_aggs)
    return non_hot_df.unionByName(hot_df.join(F.broadcast(hot_aggs), key, "left"))


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, skewed_keys: Sequence
) -> DataFrame:
    """Left-join ``df`` to ``lookup``, salting the ``skewed_keys`` that repeat on both sides.

    These keys produce far more output than input, so adaptive query execution (AQE) does not
    detect the skew. Salting spreads their rows across tasks and replicates the matching lookup
    rows for each salt. All other keys use an unsalted join, where AQE can still split large ones.
    """
    if not skewed_keys:
        return skew_aware_join(df, lookup, [key])
    is_hot = null_safe_isin(key, skewed_keys)
    salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    sides = (
        df.filter(is_hot).withColumn(
            "_salt", F.pmod(F.hash(*df.columns), F.lit(_NUM_SALTS))
        ),
        lookup.filter(is_hot).withColumn("_salt", F.explode(salts)),
    )
    left, right = (
        side.repartition(get_shuffle_partitions(df), key, "_salt") for side in sides
    )
    hot_df = left.join(right.hint("merge"), [key, "_salt"], "left").drop("_salt")
    return skew_aware_join(
        df.filter(~is_hot), lookup.filter(~is_hot), [key]
    ).unionByName(hot_df)


def null_safe_isin(key: str, values: Sequence) -> Column:
    """Like ``isin``, but treats null as a comparable value and never returns null."""
    return F.when(F.isnull(key), None in values).otherwise(
        F.col(key).isin(values).eqNullSafe(True)
    )


def estimate_partitions_by_rows(table: DataFrame) -> int:
    """Estimate a partition count for a stored table that uses all cores and keeps tasks small."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(table.count() / _ROWS_PER_TASK), cores)


def estimate_partitions_by_size(*tables: DataFrame) -> int:
    """Like ``estimate_partitions_by_rows``, but uses file sizes to avoid scanning the data."""
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(sum(map(stored_bytes, tables)) / _STORED_BYTES_PER_TASK), cores
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
