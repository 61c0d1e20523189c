"""Shared sources, sinks and query startup for the streaming jobs.

None of the jobs sets a watermark: records can arrive weeks late or have dates that are off by
centuries, and none may be dropped. State is therefore stored on disk in RocksDB.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import Feed
from bankmart.sources.merge_table import MergeTable
from bankmart.sources.storage import session_setting

MAX_FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the checkpointed streaming query that updates it."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    state_partitions: int | None

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query with the given trigger, resuming from its checkpoint if one exists."""
        with _use_state_defaults(self.spark, self.state_partitions):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def create_append_sink(
    stream_df: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> LiveTable:
    """Create an append-only Parquet sink. The file sink's log ensures exactly-once output."""
    spark = stream_df.sparkSession
    path = f"{folder}/table"
    writer = stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{folder}/checkpoint"
    )
    read = partial(spark.read.schema(stream_df.schema).parquet, path)
    return LiveTable(spark, writer, read, settings.state_partitions)


def create_merge_sink(
    stream_df: DataFrame,
    folder: str,
    merge_rule: str,
    settings: Settings = DEFAULTS,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> LiveTable:
    """Create a sink that applies ``transform`` to each micro-batch and upserts with ``merge_rule``.

    Writes are idempotent: a batch replayed after a failure overwrites its previous attempt.
    """
    spark = stream_df.sparkSession
    schema = spark.sql(
        merge_rule, rows=transform(spark.createDataFrame([], stream_df.schema))
    ).schema
    table = MergeTable(spark, f"{folder}/table", schema, merge_rule)
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(
            lambda batch_df, batch_id: table.merge(transform(batch_df), batch_id)
        )
    )
    return LiveTable(spark, writer, table.read, settings.state_partitions)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    ``dropDuplicates`` alone would shuffle every duplicate of a hot key to one task, so each Arrow
    batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def read_feed_stream(
    spark: SparkSession, feed: Feed, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream raw feed rows from Parquet files as they arrive in a folder."""
    reader = spark.readStream.schema(feed.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


@contextmanager
def _use_state_defaults(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries copy them at startup."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    overrides = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    if partitions:
        overrides["spark.sql.shuffle.partitions"] = partitions
    with ExitStack() as stack:
        for name, value in overrides.items():
            stack.enter_context(session_setting(spark, name, value))
        yield
