"""The landing zone for uploaded CSV files awaiting ingestion.

An upload is a file at ``<feed>/<name>``. One that is too large for a single writer may instead
arrive in numbered chunks, at ``feed=<feed>/file_name=<name>/piece=<n>/<any name>``; only chunk 0
starts with the header. Names that begin with ``.`` or ``_`` are ignored, so a producer can write
under such a name and rename the file once it is complete.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.sources.csv_lines import CsvFormat, parse_lines
from bankmart.sources.feeds import Feed
from bankmart.sources.storage import (
    exists,
    count_input_files,
    is_complete,
    replacing_writer,
    create_scratch_folder,
)

LINES_PER_CHUNK = 1_000_000

# Position of each segment in the path of an unchunked upload, counted from the end.
_PATH_SEGMENT_DEPTHS = {"feed": 2, "file_name": 1}
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class LandingFolder:
    """A landing directory whose files share one CSV format."""

    spark: SparkSession
    path: str
    csv: CsvFormat = CsvFormat()

    def list_files(self) -> DataFrame:
        """List each upload with its size and modification time, without opening any files."""
        return (
            self._parts()
            .groupBy("feed", "file_name")
            .agg(
                F.sum("length").alias("size_bytes"),
                F.max("modificationTime").alias("modified_at"),
            )
        )

    def paths_of(self, uploads: DataFrame) -> dict[str, list[str]]:
        """Return the given uploads' file paths by feed, as lists to pass to Spark readers."""
        files = self._parts().join(uploads, ["feed", "file_name"], "left_semi")
        return dict(files.groupBy("feed").agg(F.collect_list("path")).collect())

    def placed_lines(self, feed: Feed, paths: Sequence[str] | None = None) -> DataFrame:
        """Read lines from the feed's files, or ``paths``, with their position and ``is_header``.

        ``split`` orders a file's input splits, and ``serial`` increments by one per line in each.
        """
        lines = self._lines(feed) if paths is None else self._lines_at(paths)
        chunk_id = F.regexp_extract(
            "_metadata.file_path", "/piece=([0-9]+)/", 1
        ).try_cast("bigint")
        split = F.struct(
            F.zeroifnull(chunk_id).alias("piece"), "_metadata.file_block_start"
        )
        row_id = F.monotonically_increasing_id()
        return self._marked_lines(lines, split.alias("split"), row_id.alias("serial"))

    def read(self, feed: Feed) -> DataFrame:
        """Parse all of the feed's files. The result is empty if nothing was uploaded."""
        return parse_lines(self._data_lines(self._lines(feed)), feed.schema, self.csv)

    def file_count(self, feed: Feed) -> int:
        """Count the feed's input files, including individual chunks."""
        return count_input_files(self._lines(feed))

    def stream(self, feed: Feed, files_per_batch: int) -> DataFrame:
        """Stream the feed's rows with their ``file_name``, processing each new file once."""
        lines = self.spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch
        ).text(f"{self.path}/{{{feed.name},feed={feed.name}}}", **self._text_options)
        return parse_lines(
            self._data_lines(lines), feed.schema, self.csv, keep=["file_name"]
        )

    @property
    def _text_options(self) -> dict[str, object]:
        return {"lineSep": self.csv.line_end, "recursiveFileLookup": True}

    def _parts(self) -> DataFrame:
        files = self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        path = F.col("_metadata.file_path")
        return files.select(_name(path, "feed"), _name(path, "file_name"), "*")

    def _lines(self, feed: Feed) -> DataFrame:
        candidates = (f"{self.path}/{feed.name}", f"{self.path}/feed={feed.name}")
        feed_dirs = [path for path in candidates if exists(self.spark, path)]
        return self.spark.read.text(feed_dirs, **self._text_options)

    def _lines_at(self, paths: Sequence[str]) -> DataFrame:
        escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
        return self.spark.read.text(escaped_paths, **self._text_options)

    def _data_lines(self, lines: DataFrame) -> DataFrame:
        return self._marked_lines(lines).filter(~F.col("is_header"))

    def _marked_lines(self, lines: DataFrame, *extra_columns: Column) -> DataFrame:
        path = F.col("_metadata.file_path")
        is_header = F.lit(False)
        if self.csv.header:
            is_first_chunk = path.contains("/piece=0/") | ~path.contains("/piece=")
            is_first_split = is_first_chunk & (F.col("_metadata.file_block_start") == 0)
            is_header = (
                _differs_from_previous_row(F.xxhash64(path, is_first_split))
                & is_first_split
            )
        text = F.col("value").alias("line_text")
        return lines.select(
            _name(path, "file_name"), text, is_header.alias("is_header"), *extra_columns
        )


def restore_uploads(
    archive: DataFrame,
    parent_dir: str | None = None,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> LandingFolder:
    """Restore CSV uploads from the line-level archive into a new landing directory.

    The directory is created under ``parent_dir``, or under a scratch directory by default. The
    write is skipped if an earlier run already completed it.
    """
    spark = archive.sparkSession
    path = f"{parent_dir or create_scratch_folder(spark)}/landing"
    landing = LandingFolder(spark, path, CsvFormat(line_end="\r\n"))
    if not is_complete(spark, path):
        write_uploads(archive, landing, "overwrite", lines_per_piece)
    return landing


def write_uploads(
    archive: DataFrame,
    landing: LandingFolder,
    mode: str,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Write archived uploads to a landing directory, splitting large ones in task-sized chunks."""
    partition_keys = ["feed", "file_name", "piece"]
    lines = (
        archive.withColumn(
            "piece", ((F.col("line_no") - 1) / lines_per_piece).cast("bigint")
        )
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "line_no")
        .select(*partition_keys, "line_text")
    )
    writer = replacing_writer(lines).mode(mode).partitionBy(*partition_keys)
    writer.text(landing.path, lineSep=landing.csv.line_end)


def _name(path: Column, segment: str) -> Column:
    """Extract the ``feed`` or ``file_name`` from the URL of an uploaded file."""
    depth = _PATH_SEGMENT_DEPTHS[segment]
    partition_value = F.substr(
        _extract_path_segment(path, depth + 2), F.lit(len(segment) + 2)
    )
    unescaped = F.replace(_unescape(partition_value), F.lit(_EMPTY_PARTITION_VALUE))
    return (
        F.when(path.contains("/piece="), unescaped)
        .otherwise(_extract_path_segment(path, depth))
        .alias(segment)
    )


def _extract_path_segment(url: Column, depth: int) -> Column:
    return _unescape(F.substring_index(F.substring_index(url, "/", -depth), "/", 1))


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _differs_from_previous_row(value: Column) -> Column:
    """Check whether a numeric value differs from that of the previous row in the partition.

    The text source has no line numbers, and a window would shuffle each file to a single task just
    to find its first line. Only this value is sent to Python; the lines stay in the JVM.
    """

    def detect_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            values = batch.to_numpy()
            changed = values != np.roll(values, 1)
            changed[0] = values[0] != previous
            previous = values[-1]
            yield pa.array(changed)

    return F.arrow_udf(detect_changes, "boolean").asNondeterministic()(value)
