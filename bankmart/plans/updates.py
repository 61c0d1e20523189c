"""Jobs that apply incremental holdings updates to stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.dates import date_key
from bankmart.functions.numbers import count_true
from bankmart.operators.joins import skew_aware_join
from bankmart.operators.timelines import build_scd2_history, state_as_of
from bankmart.plans.clean import CleanTables, get_latest_clean_records
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import (
    BALANCE_COLUMNS,
    CONTACT_UPDATES,
    HOLDING_UPDATES,
    HOLDINGS,
)
from bankmart.sources.merge_table import MergeTable, build_keep_first_rule
from bankmart.sources.tidy import normalize_feed, tidy_value
from bankmart.sources.warehouse import Layer

# Slowly changing attributes of a customer profile.
CHANGING_ATTRIBUTES = ("city", "preferred_channel", "marital_status")

BALANCE_LOG_SCHEMA = (
    "customer_id string, product_id string, acquisition_date_key int, balance decimal(18,2), "
    "update_id bigint"
)

_UPDATE_ORDER_COLUMNS = ("delivered_at", "update_id")
_HOLDING_KEY = ("customer_id", "product_id")
_CURRENT_HOLDINGS_SCHEMA = (
    "customer_id string, product_id string, acquisition_time timestamp_ntz, "
    "total_account_balance decimal(12,2), total_liabilities decimal(12,2), "
    "delivered_at timestamp_ntz, update_id bigint"
)
_BACKLOG_BATCHES = 3


class CurrentHoldings:
    """Current-state table with the latest holding record per customer and product.

    Record precedence depends only on record values, so merges are idempotent and independent of
    batch order and batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        order_by = [
            f"{name} DESC NULLS LAST"
            for name in ("acquisition_time", *_UPDATE_ORDER_COLUMNS)
        ]
        order_by += [f"{name} NULLS LAST" for name in BALANCE_COLUMNS]
        merge_rule = build_keep_first_rule(_HOLDING_KEY, order_by)
        self._settings = settings
        self._table = MergeTable(spark, path, _CURRENT_HOLDINGS_SCHEMA, merge_rule)

    def load(self, raw_holdings: DataFrame) -> None:
        """Overwrite the table with a full extract, the baseline for incremental updates."""
        latest_records = get_latest_clean_records(
            raw_holdings,
            _HOLDING_KEY,
            "acquisition_time",
            BALANCE_COLUMNS,
            self._settings,
        )
        null_update_columns = {
            "delivered_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("bigint"),
        }
        self._table.replace(latest_records.withColumns(null_update_columns))

    def merge(self, raw_updates: DataFrame) -> None:
        """Upsert a batch, updating existing holdings only when the incoming record is newer."""
        optional_columns = (
            "acquisition_time",
            *BALANCE_COLUMNS,
            *_UPDATE_ORDER_COLUMNS,
        )
        self._table.merge(
            normalize_feed(raw_updates, self._settings, _HOLDING_KEY, optional_columns)
        )

    def read(self) -> DataFrame:
        """Return one row per customer and product; ``update_id`` is null for full-extract rows."""
        return self._table.read().select(
            *_HOLDING_KEY,
            F.col("acquisition_time").cast("date").alias("acquisition_date"),
            "total_account_balance",
            "total_liabilities",
            "update_id",
        )


def split_update_batches(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split updates into ``num_batches`` consecutive ``delivered_at`` intervals of equal length."""
    min_time, max_time = updates.agg(
        F.min("delivered_at"), F.max("delivered_at")
    ).first()
    if min_time is None:
        return []
    delivered_at = F.col("delivered_at")
    boundaries = (
        min_time + (max_time - min_time) / num_batches * i for i in range(num_batches)
    )
    starts = [
        F.lit(boundary.isoformat()).cast("timestamp_ntz") for boundary in boundaries
    ]
    end_filters = [*(delivered_at < start for start in starts[1:]), F.lit(True)]
    return [
        updates.filter((delivered_at >= start) & end_filter)
        for start, end_filter in zip(starts, end_filters)
    ]


def apply_profile_updates(
    raw_holdings: DataFrame, updates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the slowly changing attributes of raw holdings with the latest non-null updates."""
    profile_updates = _extract_profile_updates(updates, settings)
    latest_values = profile_updates.groupBy(
        F.col("customer_id").alias("customer_key")
    ).agg(
        *(_latest_non_null(name).alias(f"new_{name}") for name in CHANGING_ATTRIBUTES)
    )
    keyed_holdings = raw_holdings.withColumn(
        "customer_key", tidy_value("customer_id", settings)
    )
    patched_cells = count_true(
        F.isnotnull(f"new_{name}") for name in CHANGING_ATTRIBUTES
    )
    return skew_aware_join(keyed_holdings, latest_values, ["customer_key"]).select(
        *_HOLDING_KEY,
        *(F.coalesce(f"new_{name}", name).alias(name) for name in CHANGING_ATTRIBUTES),
        patched_cells.alias("patched_cells"),
    )


def _extract_profile_updates(updates: DataFrame, settings: Settings) -> DataFrame:
    return normalize_feed(
        updates,
        settings,
        ["customer_id"],
        (*_UPDATE_ORDER_COLUMNS, *CHANGING_ATTRIBUTES),
    )


def _latest_non_null(column_name: str) -> Column:
    """Build an aggregate expression for the column's latest non-null value in update order."""
    return F.max_by(
        column_name, F.when(F.isnotnull(column_name), F.struct(*_UPDATE_ORDER_COLUMNS))
    )


def merge_holding_updates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the full holdings extract, then upsert incremental updates in chronological batches."""
    path = Layer(spark, settings.warehouse, "current").path("holdings")
    holdings = CurrentHoldings(spark, path, settings)
    holdings.load(HOLDINGS.read(spark, data_dir))
    for batch in split_update_batches(
        HOLDING_UPDATES.read(spark, data_dir), _BACKLOG_BATCHES
    ):
        holdings.merge(batch)
    return holdings.read()


def patch_by_key(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a copy of raw holdings with each customer's latest city, channel and marital status."""
    patched_profiles = apply_profile_updates(
        HOLDINGS.read(spark, data_dir), HOLDING_UPDATES.read(spark, data_dir), settings
    )
    return Layer(spark, settings.warehouse, "current").replace(
        "patched_profiles", patched_profiles
    )


def customer_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's city, channel and marital status."""
    profile_updates = _extract_profile_updates(
        HOLDING_UPDATES.read(spark, data_dir), settings
    ).distinct()
    history = build_scd2_history(
        profile_updates, "customer_id", *_UPDATE_ORDER_COLUMNS, CHANGING_ATTRIBUTES
    )
    return Layer(spark, settings.warehouse, "history").replace("customers", history)


def contact_profile_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each contact update with the customer's point-in-time city, channel and marital status.

    Using the current profile would attribute past contacts to cities that customers moved to
    later. Before its first update, an attribute falls back to the clean customers table.
    Contacts without a valid customer ID have a null profile.
    """
    columns = (
        "customer_id",
        *_UPDATE_ORDER_COLUMNS,
        "campaign_id",
        "promotion_type",
        "click_status",
    )
    contacts = normalize_feed(
        CONTACT_UPDATES.read(spark, data_dir), settings, optional=columns
    ).distinct()
    baseline_profiles = CleanTables(spark, data_dir, settings).customers
    profile_updates = _extract_profile_updates(
        HOLDING_UPDATES.read(spark, data_dir), settings
    ).distinct()
    # Baseline profiles get a null delivered_at, so they sort before all updates.
    profiles = profile_updates.unionByName(baseline_profiles, allowMissingColumns=True)
    valid_contacts = contacts.filter(F.isnotnull("customer_id"))
    enriched = state_as_of(
        valid_contacts,
        profiles,
        "customer_id",
        *_UPDATE_ORDER_COLUMNS,
        CHANGING_ATTRIBUTES,
    )
    contact_profiles = enriched.unionByName(
        contacts.filter(F.isnull("customer_id")), allowMissingColumns=True
    )
    return Layer(spark, settings.warehouse, "history").replace(
        "contact_profiles", contact_profiles
    )


def table_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the balance log by appending the full extract, then the incremental updates."""
    history_layer = Layer(spark, settings.warehouse, "history")
    table_name = "balances"
    exprs = [
        tidy_value("customer_id", settings),
        tidy_value("product_id", settings),
        date_key(tidy_value("acquisition_date", settings)),
        tidy_value("total_account_balance", settings),
    ]
    columns = history_layer.create(table_name, BALANCE_LOG_SCHEMA).columns
    history_layer.append(
        table_name, HOLDINGS.read(spark, data_dir).select(*exprs), columns[: len(exprs)]
    )
    history_layer.append(
        table_name, HOLDING_UPDATES.read(spark, data_dir).select(*exprs, "update_id")
    )
    return history_layer.read(table_name)
