"""Ingest files from a landing folder into bronze, with file- and line-level auditing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.operators.audit import count_table_rows, union_all
from bankmart.operators.joins import skew_aware_join
from bankmart.plans.bronze import (
    require_landing_folder,
    restore_feeds,
    flag_malformed_lines,
)
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.append_log import AppendLog
from bankmart.sources.csv_lines import parse_lines
from bankmart.sources.feeds import BASE_FEEDS
from bankmart.sources.landing import LandingFolder
from bankmart.sources.storage import Scratch, materialize, create_scratch_folder
from bankmart.sources.warehouse import Layer

LINE_COUNT_COLUMNS = (
    "data_lines",
    "loaded_rows",
    "skipped_lines",
    "padded_lines",
    "cut_lines",
)

_FEEDS_BY_NAME = {feed.name: feed for feed in BASE_FEEDS}
_FILE_KEY = ["feed", "file_name"]
_FILE_SCHEMA = "feed string, file_name string"
_HISTORY_SCHEMA = f"{_FILE_SCHEMA}, loaded_rows bigint"
_MALFORMED_LINES_TABLE = "load_lines"


class BronzeLoader:
    """Run full or incremental loads of uploaded files into bronze."""

    def __init__(self, landing: LandingFolder, warehouse: str | None):
        require_landing_folder(landing)
        self._spark = landing.spark
        self._landing = landing
        warehouse = warehouse or create_scratch_folder(self._spark)
        self._bronze, self._quarantine, self._reports = (
            Layer(self._spark, warehouse, name)
            for name in ("bronze", "quarantine", "reports")
        )

    def load_all(self) -> DataFrame:
        """Run a full load, overwriting bronze, ``quarantine.load_lines`` and ``reports.load``.

        Each skipped, padded or truncated line is quarantined with its line number and error type.
        Return a report of per-file line counts, validated against the bronze row counts.
        """
        with Scratch(self._spark) as scratch:
            lines = scratch.store(self._judged_lines(dict.fromkeys(_FEEDS_BY_NAME)))
            tables = self._bronze.replace_all(
                _FEEDS_BY_NAME, lambda feed: self._rows(lines, feed)
            )
            malformed_lines = self._quarantine.replace(
                _MALFORMED_LINES_TABLE, _number_malformed_lines(lines)
            )
            report = self._reports.replace(
                "load", _build_load_report(lines, malformed_lines)
            )
        reported_counts = dict(report.groupBy("feed").sum("loaded_rows").collect())
        for feed, stored_count in count_table_rows(tables).collect():
            if stored_count != reported_counts.get(feed, 0):
                raise RuntimeError(
                    f"bronze {feed} has {stored_count} rows, not those that were loaded"
                )
            self._history(feed).append(_build_history_entries(report, feed))
        return report

    def report(self) -> DataFrame:
        """Read the report written by the last ``load_all``."""
        return self._reports.read("load")

    def backlog(self) -> DataFrame:
        """List files with their size and ``state`` (ignored, loaded or waiting) without opening them."""
        state = (
            F.when(~F.col("feed").isin(*_FEEDS_BY_NAME), "ignored")
            .when(F.isnotnull("loaded_rows"), "loaded")
            .otherwise("waiting")
        )
        files = self._landing.list_files().join(self._loaded_files(), _FILE_KEY, "left")
        return files.select(*_FILE_KEY, "size_bytes", state.alias("state"))

    def load_waiting(self) -> DataFrame:
        """Append pending files to bronze and quarantine their malformed lines.

        Return the backlog as it was before the load, with a ``new_rows`` column.
        """
        for feed in _FEEDS_BY_NAME:
            self._prepare_for_appends(feed)
        backlog = materialize(self.backlog())
        is_pending = F.col("state") == "waiting"
        if paths_by_feed := self._landing.paths_of(backlog.filter(is_pending)):
            with Scratch(self._spark) as scratch:
                lines = scratch.store(self._judged_lines(paths_by_feed))
                self._quarantine_once(scratch.store(_number_malformed_lines(lines)))
                for feed in paths_by_feed:
                    entries = _build_history_entries(_count_lines(lines), feed)
                    self._history(feed).append(entries, self._rows(lines, feed))
        new_rows = (
            F.when(is_pending, F.zeroifnull("loaded_rows"))
            .otherwise(0)
            .alias("new_rows")
        )
        return backlog.join(self._loaded_files(), _FILE_KEY, "left").select(
            *backlog.columns, new_rows
        )

    def _quarantine_once(self, malformed_lines: DataFrame) -> None:
        """Quarantine malformed lines before their files are marked loaded, so a crash loses none.

        The quarantine keeps its own log of processed files, which makes retries idempotent.
        """
        if not self._quarantine.has(_MALFORMED_LINES_TABLE):
            self._quarantine.replace(_MALFORMED_LINES_TABLE, malformed_lines.limit(0))
        log = AppendLog(
            self._spark,
            self._quarantine.path(_MALFORMED_LINES_TABLE),
            "uploads",
            _FILE_SCHEMA,
        )
        log.recover()
        new_lines = skew_aware_join(
            malformed_lines, log.entries(), _FILE_KEY, "left_anti"
        )
        if not new_lines.isEmpty():
            log.append(new_lines.select(*_FILE_KEY).distinct(), new_lines)

    def _prepare_for_appends(self, feed: str) -> None:
        history = self._history(feed)
        if not self._bronze.has(feed):
            self._bronze.create(feed, _FEEDS_BY_NAME[feed].schema.toDDL())
        elif not history.exists() and not self._bronze.read(feed).isEmpty():
            raise ValueError(
                f"it is not known which files bronze {feed} holds; build it anew"
            )
        history.recover()

    def _history(self, feed: str) -> AppendLog:
        return AppendLog(
            self._spark, self._bronze.path(feed), "uploads", _HISTORY_SCHEMA
        )

    def _loaded_files(self) -> DataFrame:
        return union_all(self._history(feed).entries() for feed in _FEEDS_BY_NAME)

    def _judged_lines(
        self, paths_by_feed: Mapping[str, Sequence[str] | None]
    ) -> DataFrame:
        lines = union_all(
            self._landing.placed_lines(_FEEDS_BY_NAME[feed], paths).withColumn(
                "feed", F.lit(feed)
            )
            for feed, paths in paths_by_feed.items()
        )
        flagged_lines = flag_malformed_lines(lines, self._landing.csv)
        return flagged_lines.withColumn(
            "problem", F.when(~F.col("is_header"), F.col("problem"))
        )

    def _rows(self, lines: DataFrame, feed: str) -> DataFrame:
        data_lines = lines.filter((F.col("feed") == feed) & ~F.col("is_header"))
        return parse_lines(data_lines, _FEEDS_BY_NAME[feed].schema, self._landing.csv)


def _number_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their ``line_no``, using split offsets to avoid sorting lines."""
    file_window = Window.partitionBy(*_FILE_KEY).orderBy("split")
    offset = F.sum("lines").over(file_window) - F.col("last_serial")
    split_offsets = (
        lines.groupBy(*_FILE_KEY, "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn("shift", offset)
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return skew_aware_join(
        lines.filter(F.isnotnull("problem")), split_offsets, [*_FILE_KEY, "split"]
    ).select(*_FILE_KEY, line_no, "problem", "field_count", "line_text")


def _count_lines(lines: DataFrame) -> DataFrame:
    problem = F.col("problem")
    total = F.count_if(~F.col("is_header"))
    skipped = F.count_if(problem.isin("empty", "bad_quote"))
    padded = F.count_if(problem == "short")
    truncated = F.count_if(problem == "long")
    counts = zip(
        LINE_COUNT_COLUMNS, (total, total - skipped, skipped, padded, truncated)
    )
    return lines.groupBy(*_FILE_KEY).agg(*(count.alias(name) for name, count in counts))


def _build_load_report(lines: DataFrame, malformed_lines: DataFrame) -> DataFrame:
    first_errors = malformed_lines.groupBy(*_FILE_KEY).agg(
        F.min("line_no").alias("first_fault_line")
    )
    status = (
        F.when(F.col("skipped_lines") == 0, "loaded")
        .when(F.col("loaded_rows") == 0, "failed")
        .otherwise("partial")
    )
    counts = _count_lines(lines).join(first_errors, _FILE_KEY, "left")
    return counts.select(
        *_FILE_KEY, status.alias("status"), *LINE_COUNT_COLUMNS, "first_fault_line"
    )


def _build_history_entries(counts: DataFrame, feed: str) -> DataFrame:
    return counts.filter(F.col("feed") == feed).select(*_FILE_KEY, "loaded_rows")


def checked_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the archived uploads into bronze and return a report of per-file line counts."""
    return BronzeLoader(
        restore_feeds(spark, data_dir, *BASE_FEEDS), settings.warehouse
    ).load_all()
