"""Bucketed scratch tables, which Spark can group by their keys without a shuffle.

For the feed data, Parquet output is about a quarter the size of the equivalent shuffle write.
"""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from bankmart.sources.storage import get_parquet_codec, create_scratch_folder

# Below this row count, a shuffle is cheaper than writing a bucketed table.
_LEAST_ROWS = 500_000
# One task can sort or aggregate this many rows in memory.
_ROWS_PER_BUCKET = 1_000_000
# Each write task creates a file per bucket. Above this, small-file overhead outweighs the gain.
_MAX_BUCKETS = 512


def bucket_count(table: DataFrame) -> int | None:
    """Choose a bucket count for a persisted table, or return None if a shuffle is cheaper."""
    num_rows = table.count()
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(math.ceil(num_rows / _ROWS_PER_BUCKET), parallelism)
    return (
        num_buckets if num_rows >= _LEAST_ROWS and num_buckets <= _MAX_BUCKETS else None
    )


def in_buckets(rows: DataFrame, keys: Sequence[str], num_buckets: int) -> DataFrame:
    """Materialize ``rows`` bucketed by ``keys``, so one task reads all rows with the same key."""
    spark = rows.sparkSession
    table_name = f"bankmart_{uuid.uuid4().hex}"
    # Renaming strips the columns' table qualifier, which would make a union lose the bucketing.
    aliases = {
        column: f"column_{position}" for position, column in enumerate(rows.columns)
    }
    rows.toDF(*aliases.values()).write.bucketBy(
        num_buckets, [aliases[key] for key in keys]
    ).saveAsTable(
        table_name,
        "parquet",
        path=f"{create_scratch_folder(spark)}/rows",
        compression=get_parquet_codec(spark),
    )
    try:
        return spark.table(table_name).toDF(*aliases)
    finally:
        # The table is external, so only its catalog entry is dropped. The DataFrame has already
        # resolved its layout.
        spark.sql(f"DROP TABLE {table_name}")
