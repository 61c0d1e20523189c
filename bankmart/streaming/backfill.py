"""Backfill live tables by replaying stored feeds."""

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.settings import Settings
from bankmart.sources.feeds import ALL_FEEDS, UPLOAD_ARCHIVE, Feed
from bankmart.sources.landing import LandingFolder, restore_uploads
from bankmart.sources.storage import (
    get_fingerprint,
    count_input_files,
    is_complete,
    replacing_writer,
)
from bankmart.sources.warehouse import Layer
from bankmart.streaming.runtime import MAX_FILES_PER_BATCH, read_feed_stream

_MIN_BATCHES = 3


class Backfill:
    """Replays stored feeds as streams and provides the output ``folder`` for the target table.

    The folder name includes a hash of the feed fingerprints and settings. With a warehouse, an
    interrupted backfill therefore resumes from its checkpoint, while changed inputs start a new one.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings, table: str
    ):
        self._spark = spark
        self._data_dir = data_dir
        inputs = [
            settings,
            *(get_fingerprint(spark, feed.path(data_dir)) for feed in ALL_FEEDS),
        ]
        version = hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
        self.folder = (
            f"{Layer(spark, settings.warehouse, 'backfill').folder}/{table}-{version}"
        )

    def replay(self, feed: Feed) -> DataFrame:
        """Replay the feed as a stream of multiple micro-batches.

        A feed with enough files is read in place. Otherwise it is first split into more files,
        with its rows unchanged.
        """
        source_dir = self._data_dir
        num_files = self._count_files(feed, source_dir)
        if num_files < _MIN_BATCHES:
            source_dir = self._split(feed)
            num_files = self._count_files(feed, source_dir)
        return read_feed_stream(
            self._spark, feed, feed.path(source_dir), compute_batch_size(num_files)
        )

    def uploads(self, feed: Feed) -> LandingFolder:
        """Restore the feed's archived uploads to a landing folder and return it."""
        archive = UPLOAD_ARCHIVE.read(self._spark, self._data_dir)
        return restore_uploads(archive.filter(F.col("feed") == feed.name), self.folder)

    def _count_files(self, feed: Feed, data_dir: str) -> int:
        return count_input_files(feed.read(self._spark, data_dir))

    def _split(self, feed: Feed) -> str:
        """Copy the feed into about one file per core per batch and return the new data folder."""
        path = feed.path(self.folder)
        if not is_complete(self._spark, path):
            df = feed.read(self._spark, self._data_dir)
            num_files = _MIN_BATCHES * self._spark.sparkContext.defaultParallelism
            rows_per_file = math.ceil(df.count() / num_files)
            replacing_writer(df).option("maxRecordsPerFile", rows_per_file).parquet(
                path
            )
        return self.folder


def compute_batch_size(num_pending_files: int) -> int:
    """Return the files per micro-batch, sized so an interruption loses only part of the work."""
    return min(max(1, math.ceil(num_pending_files / _MIN_BATCHES)), MAX_FILES_PER_BATCH)
