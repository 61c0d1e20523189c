"""Join operators that handle skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_aware_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``left`` to ``right`` so that adaptive execution can split skewed partitions.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A plain join to an aggregate on the same
    keys meets neither condition, and sends the hot key to one task. Adding a hash of the keys to
    the join condition gives the join its own shuffles. No broadcast is forced, but Spark can still
    choose one if ``right`` is small at runtime.
    """
    # Seed the hash with the right side's column names so consecutive joins on a key also reshuffle.
    key_hash = F.xxhash64(F.lit(",".join(right.columns)), *join_keys)
    _validate_join_key_types(left, right, join_keys)
    hash_col = unique_column_name("_route", left, right)
    joined = left.withColumn(hash_col, key_hash).join(
        right.withColumn(hash_col, key_hash), [hash_col, *join_keys], how
    )
    return joined.drop(hash_col)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name``, which must be lowercase, until no input has that column."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def star_join(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join a fact table to dimensions mapped by join key, keeping unmatched fact rows."""
    for key, dimension in dimensions.items():
        fact = skew_aware_join(fact, dimension, [key])
    return fact


def find_keys_with_all_items(
    df: DataFrame, key: str, item_col: str, required_items: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null keys that have every required item, without a self-join."""
    has_all_items = F.lit(True)
    for item in required_items:
        has_all_items &= F.bool_or(F.col(item_col) == item)
    return (
        df.filter(F.col(key).isNotNull() & F.col(item_col).isin(*required_items))
        .groupBy(key)
        .agg(has_all_items.alias("_holds_all"))
        .filter("_holds_all")
        .select(key)
    )


def _validate_join_key_types(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> None:
    """Reject mismatched key types, which hash differently and would silently fail to match."""
    for key in join_keys:
        left_type = left.schema[key].dataType
        right_type = right.schema[key].dataType
        if left_type != right_type:
            raise TypeError(
                f"cannot join {key}: {left_type.simpleString()} to {right_type.simpleString()}"
            )
