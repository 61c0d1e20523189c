"""Impute missing values from other rows without adding rows or changing non-null values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators.cleaning import select_with_pushdown_barrier
from bankmart.operators.joins import skew_aware_join
from bankmart.operators.skew import with_group_aggregates
from bankmart.sources.storage import materialize

MAX_BROADCAST_BYTES = 32 << 20

# Per-row overhead of a two-column broadcast table, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 96


def impute_key(
    rows: DataFrame, key: str, match_on: Sequence[str], store: bool = False
) -> DataFrame:
    """Fill null keys with the minimum key among rows with the same ``match_on`` values.

    Nulls never match, and unmatched rows keep their null key. Only rows with a null key are
    joined, against a lookup aggregated to one row per join key. With ``store``, the joined rows
    are materialized so that the join runs once even if the result is read several times.
    """
    keyed_df = rows.filter(F.isnotnull(key))
    key_lookup = (
        select_with_pushdown_barrier(keyed_df, key, *match_on)
        .groupBy(*match_on)
        .agg(F.min(key).alias(key))
    )
    imputed_df = skew_aware_join(
        rows.filter(F.isnull(key)).drop(key), key_lookup, match_on
    )
    return keyed_df.unionByName(materialize(imputed_df) if store else imputed_df)


def fill_within_group(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with each column's minimum per key. Null-key rows are neither used nor filled."""
    min_exprs = {f"_lowest_{name}": F.min(name) for name in columns}
    return (
        with_group_aggregates(rows, key, min_exprs)
        .withColumns({name: F.coalesce(name, f"_lowest_{name}") for name in columns})
        .drop(*min_exprs)
    )


def fill_with_mode(rows: DataFrame, column: str) -> DataFrame:
    """Fill nulls with the column's mode, breaking ties by the smallest value.

    A subquery reads ``rows`` a second time. Shuffles are reused unless ``rows`` comes from a join,
    in which case adaptive execution may plan the two reads differently and compute the input twice.
    """
    counts = rows.groupBy(F.col(column).alias("_mode")).agg(
        F.count(column).alias("_rows")
    )
    mode = counts.orderBy(F.desc("_rows"), "_mode").limit(1).drop("_rows")
    return rows.withColumn(column, F.coalesce(column, mode.scalar()))


def estimate_mode_bytes(rows: DataFrame, column: str, key: str) -> int:
    """Estimate the size of the per-key mode table from the maximum key and value lengths.

    Reads only the two string columns and requires no sort.
    """
    max_length_exprs = (
        F.zeroifnull(F.max(F.octet_length(name))) for name in (key, column)
    )
    num_keys, *max_lengths = rows.agg(
        F.approx_count_distinct(key), *max_length_exprs
    ).first()
    return (num_keys + 1) * (sum(max_lengths) + _ROW_OVERHEAD_BYTES)


def fill_with_group_mode(
    rows: DataFrame, column: str, key: str, mode_bytes: int | None = None
) -> DataFrame:
    """Fill nulls with the column's mode per key, breaking ties by the smallest value.

    ``mode_bytes`` is an optional size estimate from ``estimate_mode_bytes``. If it is within the
    broadcast limit, the modes are broadcast to avoid shuffling ``rows``. If it is omitted, the
    modes are materialized and Spark chooses the join strategy from their actual size.
    """
    modes = (
        rows.groupBy(key, column)
        .agg(F.count(column).alias("_rows"))
        .groupBy(key)
        .agg(F.min_by(column, F.struct(F.negative("_rows"), column)).alias("_mode"))
    )
    if mode_bytes is not None and mode_bytes <= MAX_BROADCAST_BYTES:
        with_modes = rows.join(F.broadcast(modes), key, "left")
    else:
        with_modes = skew_aware_join(
            rows, materialize(modes) if mode_bytes is None else modes, [key]
        )
    return with_modes.withColumn(column, F.coalesce(column, "_mode")).select(
        rows.columns
    )
