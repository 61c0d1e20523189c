"""Per-group top-k selection and deduplication.

Each ranking is immediately followed by a filter, which lets Spark apply the group limit map-side.
Each task therefore shuffles at most ``k`` rows per key, regardless of group size.
"""

from collections.abc import Sequence
from functools import cache, cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.operators.skew import hot_keys, null_safe_isin
from bankmart.sources.buckets import bucket_count, in_buckets

_ascending = cache(F.asc_nulls_last)


def tie_break_order(columns: Sequence[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for deterministic tie-breaking."""
    return [_ascending(name) for name in columns]


def top_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
    in_key_order: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in ``rank_col``. Null keys form a group.

    With ``in_key_order``, rows are shuffled in key order. This improves compression when rows
    with the same leading key have similar values in other columns.
    """
    # Sorting by a hash first avoids comparing IDs that share a long prefix.
    partition_cols = [F.hash(*keys), *keys] if keys and not in_key_order else keys
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    in_key_order: bool = False,
) -> DataFrame:
    """Keep the first row for each key according to ``order_by``."""
    return top_rows(rows, keys, order_by, 1, "_rank", in_key_order).drop("_rank")


class BucketLayout:
    """A copy of a table bucketed by one key, reused as long as files are only appended.

    Buckets are planned lazily, once, from ``expected_df``, the data the table is expected to hold
    eventually. That estimate affects only how the work is partitioned, never the result.
    """

    def __init__(self, expected_df: DataFrame, key: str):
        self._expected, self._key = expected_df, key
        self._files: set[str] = set()
        self._rows: DataFrame | None = None

    @cached_property
    def buckets(self) -> int | None:
        """The number of buckets, or None if a shuffle is preferable for this table."""
        return bucket_count(self._expected)

    @cached_property
    def hot(self) -> list:
        """The hot key values that would produce oversized buckets."""
        return hot_keys(self._expected, self._key, partitions=self.buckets)

    def bucketed(self, table: DataFrame) -> DataFrame:
        """Return the bucketed table without hot keys. After an append, only new files are read."""
        files = set(map(unquote, table.inputFiles()))
        if self._files and self._files < files:
            reader = table.sparkSession.read.schema(table.schema)
            bucketed_df = self._rows.unionByName(
                self._store(reader.parquet(*(files - self._files)))
            )
        else:
            bucketed_df = self._store(table)
        self._files, self._rows = files, bucketed_df
        return bucketed_df

    def _store(self, rows: DataFrame) -> DataFrame:
        non_skewed_df = (
            rows.filter(~null_safe_isin(self._key, self.hot)) if self.hot else rows
        )
        return in_buckets(non_skewed_df, [self._key], self.buckets)


def deduplicate_table(
    table: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    layout: BucketLayout | None = None,
) -> DataFrame:
    """Apply ``deduplicate`` to a table that is cheap to rescan, using less disk for large tables.

    A large table is bucketed by its leading key instead of being shuffled. The output is sorted
    by that key within partitions, which improves downstream compression. Hot keys that would
    produce oversized buckets are still deduplicated map-side and shuffled.

    Calls on successive full snapshots of one Parquet table may share a ``layout`` for that key.
    """
    bucket_key = keys[0]
    layout = layout or BucketLayout(table, bucket_key)
    if not layout.buckets:
        return deduplicate(table, keys, order_by)
    non_skewed_df = deduplicate(
        layout.bucketed(table), keys, order_by
    ).sortWithinPartitions(bucket_key)
    if not layout.hot:
        return non_skewed_df
    return non_skewed_df.unionByName(
        deduplicate(
            table.filter(null_safe_isin(bucket_key, layout.hot)), keys, order_by
        )
    )


def top_k_by_frequency(
    rows: DataFrame,
    value_col: str,
    k: int,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the ``k`` most frequent non-null values per group, breaking ties by smallest value.

    Adds ``row_count`` and ``frequency_rank``. For pre-aggregated input, ``weight`` names the
    column that holds each row's count.
    """
    count_expr = F.sum(weight) if weight else F.count("*")
    counts = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count_expr.alias("row_count"))
    )
    return top_rows(
        counts, group_cols, [F.desc("row_count"), F.asc(value_col)], k, "frequency_rank"
    )
