"""Bronze layer: uploaded CSV files loaded as string columns, without cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.operators.audit import describe_columns, count_table_rows
from bankmart.operators.cleaning import select_with_pushdown_barrier
from bankmart.operators.joins import skew_aware_join
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.csv_lines import CsvFormat
from bankmart.sources.feeds import BASE_FEEDS, HOLDINGS, UPLOAD_ARCHIVE, Feed
from bankmart.sources.landing import LandingFolder, restore_uploads
from bankmart.sources.storage import exists, materialize
from bankmart.sources.warehouse import Layer

PREVIEW_SIZE = 5

_FILE_KEY = ["feed", "file_name"]


def restore_feeds(spark: SparkSession, data_dir: str, *feeds: Feed) -> LandingFolder:
    """Restore the archived uploads of the given feeds to a landing folder."""
    archive = UPLOAD_ARCHIVE.read(spark, data_dir)
    return restore_uploads(
        archive.filter(F.col("feed").isin([feed.name for feed in feeds]))
    )


def require_landing_folder(landing: LandingFolder) -> None:
    """Raise if the landing folder does not exist.

    A feed without uploads loads as an empty table, so a mistyped path would empty every table.
    """
    if not exists(landing.spark, landing.path):
        raise FileNotFoundError(f"no landing folder at {landing.path}")


def load_bronze(landing: LandingFolder, bronze: Layer) -> dict[str, DataFrame]:
    """Overwrite the three bronze tables with the contents of the landing folder."""
    require_landing_folder(landing)
    feeds = {feed.name: feed for feed in BASE_FEEDS}
    return bronze.replace_all(feeds, lambda name: landing.read(feeds[name]))


def flag_malformed_lines(lines: DataFrame, csv: CsvFormat) -> DataFrame:
    """Return the base feeds' lines with ``field_count`` and ``problem`` (null if well-formed)."""
    names = [feed.name for feed in BASE_FEEDS]
    col_counts = F.map_from_arrays(
        F.lit(names), F.lit([len(feed.columns) for feed in BASE_FEEDS])
    )
    line = F.col("line_text")
    actual = F.col("field_count")
    expected = col_counts[F.col("feed")]
    problem = (
        F.when(line == "", "empty")
        .when(actual.isNull(), "bad_quote")
        .when(actual < expected, "short")
        .when(actual > expected, "long")
    )
    lines = lines.filter(F.col("feed").isin(names))
    field_count = F.when(~csv.is_broken(line), F.size(csv.split(line))).alias(
        "field_count"
    )
    return select_with_pushdown_barrier(lines, field_count, keep=["*"]).withColumn(
        "problem", problem
    )


def find_malformed_lines(lines: DataFrame, csv: CsvFormat = CsvFormat()) -> DataFrame:
    """Return archived data lines that a load skips, pads or truncates, with their ``problem``."""
    malformed = flag_malformed_lines(lines, csv).dropna(subset="problem")
    headers = lines.groupBy(*_FILE_KEY).agg(F.min("line_no").alias("line_no"))
    return skew_aware_join(malformed, headers, headers.columns, "left_anti").select(
        "file_name", "line_no", "problem", "field_count", "line_text"
    )


def landing_manifest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List pending uploads in the landing folder, with upload time, line count and byte size."""
    archive = UPLOAD_ARCHIVE.read(spark, data_dir)
    stats = archive.groupBy(*_FILE_KEY).agg(
        F.max("uploaded_at").alias("uploaded_at"), F.count("*").alias("line_count")
    )
    return stats.join(
        restore_uploads(archive).list_files().drop("modified_at"), _FILE_KEY, "left"
    )


def bronze_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all uploads into bronze, and report the columns and counts of the stored tables."""
    landing = restore_feeds(spark, data_dir, *BASE_FEEDS)
    return describe_columns(
        load_bronze(landing, Layer(spark, settings.warehouse, "bronze"))
    )


def bronze_customer_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the uploaded holdings into bronze, and return the stored table."""
    holdings = restore_feeds(spark, data_dir, HOLDINGS).read(HOLDINGS)
    return Layer(spark, settings.warehouse, "bronze").replace(HOLDINGS.name, holdings)


def csv_line_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine malformed CSV lines so that senders can fix them."""
    malformed = find_malformed_lines(UPLOAD_ARCHIVE.read(spark, data_dir))
    return Layer(spark, settings.warehouse, "quarantine").replace(
        "csv_lines", malformed
    )


def reuploaded_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each upload's data lines and how many appeared in an earlier upload of its feed."""
    lines = UPLOAD_ARCHIVE.read(spark, data_dir)
    file_stats = materialize(
        lines.groupBy(*_FILE_KEY).agg(
            F.min("line_no").alias("header_no"),
            F.max("uploaded_at").alias("arrived_at"),
            (F.count("*") - 1).alias("data_lines"),
        )
    )
    # A line is new only in the first file that contains it. Shuffle hashes instead of full text.
    new_line_counts = (
        skew_aware_join(lines, file_stats, _FILE_KEY, "inner")
        .filter(F.col("line_no") > F.col("header_no"))
        .groupBy(
            *_FILE_KEY, "arrived_at", F.unhex(F.sha2("line_text", 256)).alias("digest")
        )
        .count()
        .groupBy("feed", "digest")
        .agg(F.min(F.struct("arrived_at", "file_name", "count")).alias("first"))
        .groupBy("feed", "first.file_name")
        .agg(F.sum("first.count").alias("new_lines"))
    )
    duplicate_count = F.col("data_lines") - F.zeroifnull("new_lines")
    return file_stats.join(new_line_counts, _FILE_KEY, "left").select(
        *_FILE_KEY, "data_lines", duplicate_count.alias("reuploaded_lines")
    )


def load_row_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows of the three raw tables to reconcile a load with its source."""
    return count_table_rows(
        {feed.name: feed.read(spark, data_dir) for feed in BASE_FEEDS}
    )


def schema_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the on-disk schema and null counts of the three raw tables."""
    tables = {feed.name: spark.read.parquet(feed.path(data_dir)) for feed in BASE_FEEDS}
    return describe_columns(tables)


def preview_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return five arbitrary raw holdings for spot-checking a load."""
    return HOLDINGS.read(spark, data_dir).limit(PREVIEW_SIZE)
