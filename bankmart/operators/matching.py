"""Find all string matches at edit distance 1 without comparing every pair.

When a string is split into segments, a single edit affects only one of them. Two strings can
therefore be one edit apart only if they are equal with some segment masked out, so the masked
string can serve as a join key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators.joins import skew_aware_join

_COARSE_PARTS = 2
_FINE_PARTS = 64


def find_one_edit_matches(
    query_df: DataFrame,
    reference_df: DataFrame,
    text_col: str,
    blocking_keys: Sequence[str],
) -> DataFrame:
    """Match each query string to all reference strings at edit distance 1 in the same block.

    An edit inserts, deletes or replaces one code point. The result contains the blocking keys, the
    query string, and the reference string as ``neighbour``.

    A semi join on masked halves cheaply prunes most reference strings without generating pairs.
    The remaining candidates are joined on fine-grained masks, which cover a single character for
    names of typical length. Even in a very large block, only true neighbours are then paired.
    """
    query_df, reference_df = (
        df.select(*blocking_keys, text_col) for df in (query_df, reference_df)
    )
    prefiltered_df = skew_aware_join(
        _generate_masked_hashes(
            reference_df, text_col, _COARSE_PARTS, growths=(-1, 0, 1)
        ),
        _generate_masked_hashes(query_df, text_col, _COARSE_PARTS)
        .drop(text_col)
        .distinct(),
        [*blocking_keys, "_mask"],
        "left_semi",
    )
    candidates = prefiltered_df.select(
        *blocking_keys, F.col(text_col).alias("neighbour")
    ).distinct()
    candidate_pairs = skew_aware_join(
        _generate_masked_hashes(
            candidates, "neighbour", _FINE_PARTS, growths=(-1, 0, 1)
        ),
        _generate_masked_hashes(query_df, text_col, _FINE_PARTS),
        [*blocking_keys, "_mask"],
        "inner",
    )
    return (
        candidate_pairs.filter(F.levenshtein(text_col, "neighbour", threshold=1) == 1)
        .select(*blocking_keys, text_col, "neighbour")
        .distinct()
    )


def _generate_masked_hashes(
    df: DataFrame, text_col: str, max_segments: int, growths: Sequence[int] = (0,)
) -> DataFrame:
    """Generate one row per masked segment, hashing the remaining prefix and suffix as ``_mask``.

    For each ``n`` in ``growths``, segment boundaries are those of a string ``n`` characters shorter.
    """
    length = F.col("_size")
    segment_index = F.col("_part")
    num_segments = F.greatest(F.least(length, F.lit(max_segments)), F.lit(1))
    start, end = (
        (length * boundary / num_segments).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    masked_hash = F.xxhash64(
        length,
        segment_index,
        F.left(F.col(text_col), start),
        F.right(F.col(text_col), length - end),
    )
    return (
        df.withColumn(
            "_size", F.explode(F.array(*(F.length(text_col) - n for n in growths)))
        )
        .withColumn("_part", F.explode(F.sequence(F.lit(0), num_segments - 1)))
        .select(*df.columns, masked_hash.alias("_mask"))
    )
