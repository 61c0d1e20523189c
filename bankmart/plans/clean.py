"""Clean layer: the feeds processed with corrected rules. All reports and models build on it.

Unlike silver, keys are repaired before deduplication, "latest" is based on parsed timestamps,
dates are parsed day first, cents are preserved and each customer has exactly one profile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.functions.dates import completed_years
from bankmart.functions.numbers import (
    MONEY_TYPE,
    WIDE_MONEY_TYPE,
    is_number,
    parse_amount,
    rounded_quotient,
)
from bankmart.operators.audit import count_table_rows
from bankmart.operators.calendar import date_bounds, build_calendar
from bankmart.operators.cleaning import (
    delete_where,
    drop_missing,
    patch_rows,
    select_with_pushdown_barrier,
)
from bankmart.operators.imputation import (
    estimate_mode_bytes,
    fill_with_group_mode,
    fill_with_mode,
    impute_key,
)
from bankmart.operators.ranking import deduplicate, tie_break_order
from bankmart.plans.layers import LayerTables
from bankmart.plans.silver import label_products
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import (
    BALANCE_COLUMNS,
    CAMPAIGNS,
    CONTACTS,
    HOLDINGS,
    PROFILE_ATTRIBUTES,
    RESPONSE_COLUMNS,
)
from bankmart.sources.storage import materialize
from bankmart.sources.tidy import is_sentinel_amount, tidy_column, tidy_value
from bankmart.sources.warehouse import Layer

_PROFILE_COLUMNS = (*PROFILE_ATTRIBUTES, "date_of_birth", "join_date")
_HOLDING_COLUMNS = (
    "customer_id",
    "product_id",
    "product_type",
    "product_name",
    "acquisition_date",
    "customer_name",
    *BALANCE_COLUMNS,
    "preferred_channel",
    "date_of_birth",
    "city",
    "gender",
    "income",
    "join_date",
    "marital_status",
)


def curate_holdings(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the latest cleaned row per customer and product, imputing missing profile values.

    Rows with a placeholder balance are dropped, but only after their profile values have been
    used for imputation.
    """
    return (
        _with_holding_keys(raw, settings, store_recovered=True)
        .transform(_clean_latest_holdings, settings)
        .transform(fill_with_mode, "preferred_channel")
        .transform(_finalize_holdings, settings)
    )


def curate_portfolios(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Like ``curate_holdings``, but omits the preferred channel, which takes a second pass."""
    latest = _clean_latest_holdings(_with_holding_keys(raw, settings), settings)
    return _finalize_holdings(latest, settings).drop("preferred_channel")


def get_rejected_holdings(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the full raw rows that ``curate_holdings`` drops, with a rejection ``reason``."""
    # Materialized row ids distinguish identical rows and provide a skew-free join key.
    keyed = materialize(
        _with_holding_keys(raw, settings).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    latest = _get_latest_holdings(keyed, settings).select(
        "row_id", F.lit(True).alias("is_latest")
    )
    balances = (parse_amount(F.col(name)) for name in BALANCE_COLUMNS)
    reason = (
        F.when(F.isnull("customer_key"), "no_customer")
        .when(F.isnull("is_latest"), "superseded")
        .when(_has_placeholder(*balances), "placeholder_amount")
    )
    flagged = keyed.join(latest, "row_id", "left")
    classified = select_with_pushdown_barrier(
        flagged, reason.alias("reason"), keep=raw.columns
    )
    bad_products = raw.filter(~_has_valid_product_id(settings)).withColumn(
        "reason", F.lit("bad_product")
    )
    return bad_products.unionByName(drop_missing(classified, ["reason"]))


def curate_contacts(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the latest cleaned contact per customer and campaign, imputing promotion types."""
    latest = _get_latest_contacts(raw, settings)
    mode_bytes = estimate_mode_bytes(raw, "promotion_type", "campaign_id")
    return fill_with_group_mode(latest, "promotion_type", "campaign_id", mode_bytes)


def curate_campaigns(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the latest cleaned row per campaign. Manual patches only fill nulls."""
    value_cols = ["campaign_name", "budget", "channel", "status"]
    return (
        get_latest_clean_records(
            raw, ["campaign_id"], "launch_time", value_cols, settings
        )
        .withColumn("launch_date", F.to_date("launch_time"))
        .transform(
            patch_rows, "campaign_id", settings.campaign_patches, only_nulls=True
        )
        .select(CAMPAIGNS.columns)
    )


def summarise_customers(
    holdings: DataFrame, settings: Settings, *extra_aggs: Column
) -> DataFrame:
    """Aggregate clean holdings to one row per customer, with profile, totals, age and tenure.

    ``extra_aggs`` are computed in the same pass to avoid joining the holdings again.
    """
    return holdings.groupBy("customer_id").agg(
        *(
            F.min(name).alias(name)
            for name in _PROFILE_COLUMNS
            if name in holdings.columns
        ),
        F.sum("total_account_balance").cast(WIDE_MONEY_TYPE).alias("total_assets"),
        F.sum("total_liabilities").cast(WIDE_MONEY_TYPE).alias("total_liabilities"),
        rounded_quotient(F.sum("income"), F.count("income"), 2)
        .cast(MONEY_TYPE)
        .alias("income"),
        completed_years(F.min("date_of_birth"), settings.today).alias("age"),
        completed_years(F.min("join_date"), settings.today).alias("tenure"),
        *extra_aggs,
    )


def holds_product(product_id: str) -> Column:
    """Return an aggregate expression that checks whether a customer holds the product."""
    return F.bool_or(F.col("product_id") == product_id)


def get_latest_clean_records(
    raw: DataFrame,
    id_cols: Sequence[str],
    time: str,
    value_cols: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Return the latest cleaned record for each combination of non-null normalised ids.

    Only the ids and the time are parsed for all rows; ``value_cols`` are parsed after
    deduplication.
    """
    keys = {f"_{name}": name for name in id_cols}
    keyed = select_with_pushdown_barrier(
        raw,
        *(tidy_value(name, settings).alias(key) for key, name in keys.items()),
        keep=["*"],
    )
    return _get_latest_rows(keyed, list(keys), time, raw.columns, settings).select(
        *(F.col(key).alias(name) for key, name in keys.items()),
        time,
        *(tidy_column(name, settings) for name in value_cols),
    )


def _has_valid_product_id(settings: Settings) -> Column:
    return is_number(tidy_value("product_id", settings)).eqNullSafe(False)


def _has_placeholder(balance: Column, liabilities: Column) -> Column:
    return is_sentinel_amount(balance) | is_sentinel_amount(liabilities)


def _with_holding_keys(
    raw: DataFrame, settings: Settings, store_recovered: bool = False
) -> DataFrame:
    """Keep rows with a valid product and add normalised keys, imputing missing customer keys."""
    match_cols = ["match_name", "date_of_birth"]
    keyed = raw.filter(_has_valid_product_id(settings)).select(
        "*",
        tidy_value("customer_id", settings).alias("customer_key"),
        tidy_value("product_id", settings).alias("product_key"),
        *(tidy_column(name, settings) for name in match_cols),
    )
    return impute_key(keyed, "customer_key", match_cols, store_recovered).drop(
        *match_cols
    )


def _get_latest_holdings(keyed: DataFrame, settings: Settings) -> DataFrame:
    keys = ["customer_key", "product_key"]
    return _get_latest_rows(keyed, keys, "acquisition_time", HOLDINGS.columns, settings)


def _clean_latest_holdings(keyed: DataFrame, settings: Settings) -> DataFrame:
    """Deduplicate holdings and fill profile nulls per customer, retaining placeholder balances."""
    latest = _get_latest_holdings(keyed, settings).select(
        F.col("customer_key").alias("customer_id"),
        F.col("product_key").alias("product_id"),
        F.to_date("acquisition_time").alias("acquisition_date"),
        *(parse_amount(F.col(name)).alias(name) for name in BALANCE_COLUMNS),
        *(tidy_column(name, settings) for name in (*_PROFILE_COLUMNS, "income")),
    )
    # Each customer now has one row per product, so the number of products bounds this window.
    customer_window = Window.partitionBy("customer_id")
    return latest.withColumns(
        {
            name: F.coalesce(name, F.min(name).over(customer_window))
            for name in PROFILE_ATTRIBUTES
        }
    )


def _finalize_holdings(latest: DataFrame, settings: Settings) -> DataFrame:
    valid_holdings = delete_where(
        latest, _has_placeholder(*map(F.col, BALANCE_COLUMNS))
    )
    return label_products(valid_holdings, settings).select(*_HOLDING_COLUMNS)


def _get_latest_contacts(raw: DataFrame, settings: Settings) -> DataFrame:
    value_cols = ["promotion_type", "click_status", "click_date"]
    return (
        get_latest_clean_records(
            raw, ["customer_id", "campaign_id"], "sent_time", value_cols, settings
        )
        .withColumn("sent_date", F.to_date("sent_time"))
        .select(CONTACTS.columns)
    )


def _get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    raw_columns: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Add the parsed ``time`` column and return the latest row for each non-null key."""
    timestamped = drop_missing(df, keys).withColumn(time, tidy_value(time, settings))
    order = [F.desc_nulls_last(time), *tie_break_order(raw_columns)]
    # Tie-breaking requires shuffling full raw rows. They compress best when rows of the same
    # campaign or product are adjacent, so sort by the customer key last.
    return deduplicate(timestamped, keys[::-1], order, in_key_order=True)


class CleanTables(LayerTables):
    """The three feeds cleaned with the corrected rules, plus two tables derived from holdings."""

    layer_name = "clean"
    build_order = (["holdings", "contacts", "campaigns"], ["customers", "calendar"])
    feeds_of = {
        "contacts": [CONTACTS],
        "campaigns": [CAMPAIGNS],
        **dict.fromkeys(["holdings", "customers", "calendar"], [HOLDINGS]),
    }
    dated = {"customers", "calendar"}

    @property
    def holdings(self) -> DataFrame:
        """One row per customer and product."""
        return self["holdings"]

    @property
    def portfolios(self) -> DataFrame:
        """Holdings without the preferred channel, which makes them cheaper to compute."""
        return self._stored_or(
            "holdings", lambda: curate_portfolios(self._raw(HOLDINGS), self.settings)
        ).drop("preferred_channel")

    @property
    def contacts(self) -> DataFrame:
        """One row per customer and campaign."""
        return self["contacts"]

    @property
    def responses(self) -> DataFrame:
        """The id and click columns of each contact, which need no promotion type imputation."""
        return self._stored_or(
            "contacts", lambda: _get_latest_contacts(self._raw(CONTACTS), self.settings)
        ).select(*RESPONSE_COLUMNS)

    @property
    def campaigns(self) -> DataFrame:
        """One row per campaign."""
        return self["campaigns"]

    @property
    def customers(self) -> DataFrame:
        """One row per customer who holds a product."""
        return self["customers"]

    def demographics(self, *aggregates: Column) -> DataFrame:
        """Return customers without the preferred channel, plus any aggregates of their holdings."""
        if not aggregates and self.is_current("customers"):
            return self.customers.drop("preferred_channel")
        return summarise_customers(self.portfolios, self.settings, *aggregates)

    def _derive(self, table: str) -> DataFrame:
        settings = self.settings
        match table:
            case "holdings":
                return curate_holdings(self._raw(HOLDINGS), settings)
            case "contacts":
                return curate_contacts(self._raw(CONTACTS), settings)
            case "campaigns":
                return curate_campaigns(self._raw(CAMPAIGNS), settings)
            case "customers":
                return summarise_customers(self.holdings, settings)
            case "calendar":
                return build_calendar(
                    date_bounds(self.portfolios, "date_of_birth", settings.today)
                )
        raise KeyError(table)


def clean_holdings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the clean holdings: the latest row per customer and product."""
    return CleanTables(spark, data_dir, settings).rebuild("holdings")


def clean_contacts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the clean contacts: the latest row per customer and campaign."""
    return CleanTables(spark, data_dir, settings).rebuild("contacts")


def clean_campaigns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the clean campaigns: one row per valid campaign id."""
    return CleanTables(spark, data_dir, settings).rebuild("campaigns")


def clean_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the clean customers: one row per customer, with totals, age and tenure."""
    return CleanTables(spark, data_dir, settings).rebuild("customers")


def clean_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the clean calendar, from the earliest birth date to a year from today."""
    return CleanTables(spark, data_dir, settings).rebuild("calendar")


def clean_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the entire clean layer for downstream reports and return row counts per table."""
    return count_table_rows(CleanTables(spark, data_dir, settings).rebuild_all())


def holdings_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine every raw holding that the clean layer drops, and report the rejection reasons."""
    rejects = get_rejected_holdings(HOLDINGS.read(spark, data_dir), settings)
    quarantined = Layer(spark, settings.warehouse, "quarantine").replace(
        "holdings", rejects
    )
    return quarantined.select(
        "product_id",
        "customer_id",
        "acquisition_date",
        "total_account_balance",
        "total_liabilities",
        "reason",
    )
