"""Refresh an existing warehouse with incremental updates."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.operators.audit import count_changes, union_all
from bankmart.operators.ranking import BucketLayout
from bankmart.plans.gold import FACT_DIMENSIONS, StarSchema
from bankmart.plans.silver import RAW_KEYS, Layouts
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.append_log import AppendLog
from bankmart.sources.buckets import bucket_count, in_buckets
from bankmart.sources.feeds import (
    BASE_FEEDS,
    CONTACT_UPDATES,
    CONTACTS,
    HOLDING_UPDATES,
    HOLDINGS,
    Feed,
)
from bankmart.sources.storage import (
    Scratch,
    materialize,
    qualify_path,
    create_scratch_folder,
    use_small_splits,
)
from bankmart.sources.views import register_views
from bankmart.sources.warehouse import Layer

_UPDATE_FEED_PAIRS = ((HOLDINGS, HOLDING_UPDATES), (CONTACTS, CONTACT_UPDATES))


def append_updates(bronze: Layer, feed: Feed, records: DataFrame) -> None:
    """Append records to a bronze table idempotently, skipping any ``update_id`` already loaded."""
    log = AppendLog(
        records.sparkSession, bronze.path(feed.name), "deliveries", "update_id bigint"
    )
    log.recover()
    with Scratch(records.sparkSession) as scratch:
        new_records = scratch.store(
            records.distinct().join(log.entries(), "update_id", "left_anti")
        )
        if not new_records.isEmpty():
            log.append(
                new_records.select("update_id"), new_records.select(feed.columns)
            )


class TableSnapshot:
    """A point-in-time copy of a stored table, used to diff it against its replacement.

    Both versions of a large table are bucketed identically, so equal rows are co-located and full
    rows can be compared without a shuffle. Pass ``buckets`` if a sufficient bucket count is already
    known; otherwise the table's rows are counted first.
    """

    def __init__(self, table: DataFrame, num_buckets: int | None = None):
        self._columns = table.columns
        self._buckets = num_buckets or bucket_count(table)
        self._rows = self._bucketed(table) if self._buckets else materialize(table)

    def changes_to(self, table: DataFrame) -> DataFrame:
        """Run ``count_changes`` between the snapshot and a later version of the table."""
        return count_changes(
            self._rows, self._bucketed(table) if self._buckets else table
        )

    def _bucketed(self, table: DataFrame) -> DataFrame:
        with use_small_splits(table.sparkSession):
            return in_buckets(table, self._columns, self._buckets)


def refresh_layers(
    spark: SparkSession,
    bronze: Layer,
    settings: Settings,
    layouts: Layouts | None = None,
) -> DataFrame:
    """Rebuild missing or stale silver and gold tables and return per-table change counts."""
    gold = StarSchema(spark, bronze.folder, settings, layouts)
    snapshots = {}
    for layer in (gold.silver, gold):
        stored_layer = Layer(spark, settings.warehouse, layer.layer_name)
        for name in layer.feeds_of:
            if not layer.is_current(name):
                num_buckets = _get_feed_bucket_count(gold, name)
                snapshot = (
                    TableSnapshot(stored_layer.read(name), num_buckets)
                    if stored_layer.has(name)
                    else None
                )
                snapshots[layer, name] = snapshot
    gold.ensure_stored()
    register_views(spark, settings.warehouse)

    changes = []
    for layer in (gold.silver, gold):
        for name in layer.feeds_of:
            current_df = layer[name]
            if snapshot := snapshots.get((layer, name)):
                counts = snapshot.changes_to(current_df)
            elif (layer, name) in snapshots:
                counts = count_changes(current_df.limit(0), current_df)
            else:
                counts = _build_unchanged_counts(current_df)
            label_columns = F.lit(layer.layer_name).alias("layer"), F.lit(name).alias(
                "table_name"
            )
            changes.append(counts.select(*label_columns, "*"))
    return materialize(union_all(changes))


def _get_feed_bucket_count(gold: StarSchema, table: str) -> int | None:
    """Return the source feed's bucket count; a silver or fact table has no more rows than its feed."""
    layout = gold.silver.layouts.get(
        gold.feeds_of[table][0].name if table in FACT_DIMENSIONS else table
    )
    return layout.buckets if layout else None


def _build_unchanged_counts(table: DataFrame) -> DataFrame:
    """Return the ``count_changes`` metrics for an unchanged table."""
    return table.select(
        *(F.count("*").alias(name) for name in ("rows_before", "rows_after")),
        *(
            F.lit(0).cast("bigint").alias(name)
            for name in ("rows_added", "rows_removed")
        ),
    )


def _plan_append_layout(bronze: Layer, feed: Feed, records: DataFrame) -> BucketLayout:
    """Plan a bucket layout sized for the bronze table plus the records to be appended."""
    key = RAW_KEYS[feed.name][0]
    table = feed.read(records.sparkSession, bronze.folder)
    return BucketLayout(union_all(df.select(key) for df in (table, records)), key)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build from the initial extract, append the updates, then refresh and report the changes."""
    settings = replace(
        settings, warehouse=settings.warehouse or create_scratch_folder(spark)
    )
    bronze = Layer(spark, settings.warehouse, "bronze")
    if qualify_path(spark, data_dir) != qualify_path(spark, bronze.folder):
        extract = {feed.name: feed.read(spark, data_dir) for feed in BASE_FEEDS}
        bronze.replace_all(extract, extract.get)
    layouts = {
        feed.name: _plan_append_layout(bronze, feed, update_feed.read(spark, data_dir))
        for feed, update_feed in _UPDATE_FEED_PAIRS
    }
    StarSchema(spark, bronze.folder, settings, layouts).ensure_stored()
    for feed, update_feed in _UPDATE_FEED_PAIRS:
        append_updates(bronze, feed, update_feed.read(spark, data_dir))
    return refresh_layers(spark, bronze, settings, layouts)
