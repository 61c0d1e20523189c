"""Sort-based exact deduplication, using only built-in Spark functions.

Normalized texts are range-partitioned using sampled bounds. Spark's external sorter sorts each
range so that duplicates are adjacent, and each text is compared in full with the previous one.
Equality is never decided by a hash.

A range bound is a text prefix followed by two tie-breakers, one hashed from the full text and one
from the row. This keeps bounds small regardless of text length and avoids skew, since texts with a
common prefix or a large duplicate group can span several ranges. Groups split across ranges are
merged afterwards, again by comparing the full text.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.columns import named, text_or_empty
from bankmart.operators.skew import get_shuffle_partitions
from bankmart.sources.storage import Scratch

_PREFIX_BYTES = 32
_TIE_BREAKER_BYTES = 8
_TEXT_KEY_BYTES = _PREFIX_BYTES + _TIE_BREAKER_BYTES
_KEY_BYTES = _TEXT_KEY_BYTES + _TIE_BREAKER_BYTES

# Use several ranges per partition to average out the error from a small sample.
_RANGES_PER_PARTITION = 16
_SAMPLES_PER_RANGE = 8
# Caps the sample at 25 MB, the range bounds at 3 MB, and split groups at two runs per range.
_MAX_RANGES = 1 << 16


def fold_ascii_case(text: Column) -> Column:
    """Convert ASCII letters to lowercase, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def find_exact_duplicates(
    docs_df: DataFrame,
    keep: str = "smallest",
    normalize: Callable[[Column], Column] = fold_ascii_case,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Texts are compared by their normalized bytes, with null treated as empty. Exactly one row per
    duplicate group is kept, even if entire rows repeat: the one with the ``"smallest"`` or
    ``"largest"`` ID. A row with a null ID is kept only if its group has no non-null ID. Empty input
    returns an empty DataFrame.
    """
    keep_order = _get_keep_order(keep)
    ranged_df = _range_partition_docs(
        docs_df, named(id_col), normalize(text_or_empty(text_col)), F.lit(True)
    )
    return _sort_and_compare(ranged_df, keep_order).drop("cargo")


def drop_exact_duplicates(
    docs_df: DataFrame,
    keep: str = "smallest",
    normalize: Callable[[Column], Column] = fold_ascii_case,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the original rows kept by ``find_exact_duplicates``, carrying them through the sort."""
    keep_order = _get_keep_order(keep)
    payload = F.struct(*map(named, docs_df.columns))
    ranged_df = _range_partition_docs(
        docs_df, named(id_col), normalize(text_or_empty(text_col)), payload
    )
    # Normalizing again after the shuffle is cheaper than shuffling both raw and normalized text.
    text = F.coalesce(F.col("cargo")[text_col].cast("string"), F.lit(""))
    shuffled_df = ranged_df.drop("content").repartition("range")
    normalized_df = shuffled_df.withColumn("content", normalize(text).cast("binary"))
    return _sort_and_compare(normalized_df, keep_order).filter("kept").select("cargo.*")


def _get_keep_order(keep: str) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )


def _range_partition_docs(
    docs_df: DataFrame, doc_id: Column, text: Column, payload: Column
) -> DataFrame:
    doc_id = doc_id.alias("doc_id")
    content = text.cast("binary").alias("content")
    num_ranges = min(
        _RANGES_PER_PARTITION * get_shuffle_partitions(docs_df), _MAX_RANGES
    )
    sample_fraction = min(
        1.0, _SAMPLES_PER_RANGE * num_ranges / max(docs_df.count(), 1)
    )
    sample_df = docs_df.sample(fraction=sample_fraction, seed=1).select(doc_id, content)
    contents_df = docs_df.select(doc_id, content, payload.alias("cargo"))
    return assign_ranges(contents_df, choose_range_bounds(sample_df, num_ranges))


def _sort_and_compare(ranged_df: DataFrame, keep_order: Column) -> DataFrame:
    with Scratch(ranged_df.sparkSession) as scratch:
        runs_df = scratch.keep(
            scratch.store(_mark_duplicate_runs(ranged_df, keep_order))
        )
    return _merge_split_runs(runs_df, keep_order)


def choose_range_bounds(sample_df: DataFrame, num_ranges: int) -> list[bytes]:
    """Return up to ``num_ranges - 1`` ascending sort keys that split the sample evenly."""
    keys = sorted(bytes(key) for (key,) in sample_df.select(_sort_key()).collect())
    return sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys}
    )


def assign_ranges(contents_df: DataFrame, bounds: list[bytes]) -> DataFrame:
    """Add each row's ``range``, and a ``may_cut`` flag if its duplicate group may span ranges."""
    packed_bounds = F.lit(b"".join(bounds))
    key = F.col("key")

    def get_bound(index: Column, length: int) -> Column:
        return F.substring(packed_bounds, (index - 1) * _KEY_BYTES + 1, length)

    def binary_search_step(index: Column, step: Column) -> Column:
        can_advance = (index + step <= len(bounds)) & (
            get_bound(index + step, _KEY_BYTES) <= key
        )
        return F.when(can_advance, index + step).otherwise(index)

    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length() + 1))]
    text_key = F.substring(key, 1, _TEXT_KEY_BYTES)
    bound_indices = F.array(F.greatest("range", F.lit(1)), F.col("range") + 1)
    may_span_ranges = F.exists(
        bound_indices, lambda index: get_bound(index, _TEXT_KEY_BYTES) == text_key
    )
    return (
        contents_df.withColumn("key", _sort_key())
        .withColumn("range", F.aggregate(F.lit(steps), F.lit(0), binary_search_step))
        .withColumn("may_cut", may_span_ranges)
        .drop("key")
    )


def _sort_key() -> Column:
    def tie_breaker(*columns: Column | str) -> Column:
        return F.unhex(F.lpad(F.hex(F.xxhash64(*columns)), 2 * _TIE_BREAKER_BYTES, "0"))

    prefix = F.rpad("content", _PREFIX_BYTES, F.lit(b"\0"))
    return F.concat(
        prefix, tie_breaker("content"), tie_breaker("doc_id", F.spark_partition_id())
    )


def _mark_duplicate_runs(ranged_df: DataFrame, keep_order: Column) -> DataFrame:
    """Mark duplicates per range. Only the first row of a possibly split run retains its content."""
    content_window = Window.partitionBy("range").orderBy("content", keep_order)
    cumulative_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy("range", "run")
    is_run_start = F.col("kept")
    return (
        ranged_df.withColumns(
            {
                "kept": ~F.col("content").eqNullSafe(
                    F.lag("content").over(content_window)
                ),
                "place": F.row_number().over(content_window),
            }
        )
        .withColumns(
            {
                "text_sha256": F.sha2("content", 256),
                "content": F.when(is_run_start & F.col("may_cut"), F.col("content")),
                "cargo": F.when(is_run_start, F.col("cargo")),
            }
        )
        .withColumn("run", F.count_if(is_run_start).over(cumulative_window))
        .withColumns(
            {
                "keep_id": F.max(F.when(is_run_start, F.col("doc_id"))).over(
                    run_window
                ),
                "group_size": F.count("*").over(run_window),
            }
        )
        .drop("place", "may_cut")
    )


def _merge_split_runs(runs_df: DataFrame, keep_order: Column) -> DataFrame:
    group_window = Window.partitionBy("content").orderBy(keep_order, "range")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    groups_df = runs_df.filter(F.isnotnull("content")).select(
        "range",
        "run",
        F.first("doc_id").over(full_group_window).alias("best_id"),
        F.sum("group_size").over(full_group_window).alias("total_size"),
        (F.row_number().over(group_window) == 1).alias("has_best"),
    )
    return runs_df.join(F.broadcast(groups_df), ["range", "run"], "left").select(
        "doc_id",
        F.coalesce("best_id", "keep_id").alias("keep_id"),
        F.coalesce("total_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("has_best", F.lit(True))).alias("kept"),
        "text_sha256",
        "cargo",
    )
