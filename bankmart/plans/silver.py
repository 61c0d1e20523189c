"""Silver layer: feeds typed and cleaned using the legacy rules that the dashboards depend on.

These rules have known quirks, preserved so that published figures stay comparable: rows are
deduplicated before their keys are repaired, "latest" compares dates as strings, dates with a time
are parsed month first, and amounts are rounded to whole units. ``bankmart.plans.clean`` fixes these.
"""

from collections.abc import Callable, Mapping
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.dates import parse_date
from bankmart.functions.numbers import parse_amount
from bankmart.functions.text import null_unless_matches, trim_lower, trim_upper
from bankmart.operators.audit import union_all
from bankmart.operators.cleaning import (
    drop_invalid_keys,
    drop_missing,
    drop_sentinel_rows,
    map_codes,
    null_sentinels,
    patch_rows,
    standardize,
)
from bankmart.operators.imputation import (
    fill_with_group_mode,
    fill_with_mode,
    fill_within_group,
    impute_key,
)
from bankmart.operators.ranking import BucketLayout, deduplicate_table, tie_break_order
from bankmart.plans.layers import LayerTables
from bankmart.settings import DEFAULTS, HIGH_SENTINEL, LOW_SENTINEL, Settings
from bankmart.sources.feeds import (
    BASE_FEEDS,
    CAMPAIGNS,
    CONTACTS,
    HOLDINGS,
    PROFILE_ATTRIBUTES,
    RESPONSE_COLUMNS,
    Feed,
)
from bankmart.sources.storage import materialize

Step = Callable[[DataFrame], DataFrame]
Layouts = Mapping[str, BucketLayout]

# Date formats accepted in holdings (explicit) and in campaigns and contacts (auto).
EXPLICIT_DATE_FORMATS = ("y-m-d", "y/m/d", "d/m/y", "d-m-y", "m/d/y h:mm")
AUTO_DATE_FORMATS = ("y-m-d", "m/d/y")

# Product codes and sentinel amounts that cause a holding to be rejected.
REJECTED_PRODUCTS = ("undefined", "nan", "error")
REJECTED_AMOUNTS = {
    "total_account_balance": (LOW_SENTINEL,),
    "total_liabilities": (LOW_SENTINEL, HIGH_SENTINEL),
}

# The raw columns on which each feed is deduplicated.
RAW_KEYS = {
    HOLDINGS.name: ("customer_id", "product_id"),
    CAMPAIGNS.name: ("campaign_id",),
    CONTACTS.name: ("customer_id", "campaign_id"),
}


def listed_date(cell: Column) -> Column:
    """Parse a date using the silver formats for holdings."""
    return parse_date(cell, EXPLICIT_DATE_FORMATS)


def auto_date(cell: Column) -> Column:
    """Parse a date using the silver formats for campaigns and contacts."""
    return parse_date(cell, AUTO_DATE_FORMATS)


def whole_amount(cell: Column) -> Column:
    """Parse an amount and round it to a whole unit, per the silver rules."""
    return parse_amount(cell, scale=0)


def label_products(df: DataFrame, settings: Settings) -> DataFrame:
    """Replace unreliable source product labels with those from the product catalogue."""
    return map_codes(
        df, "product_id", settings.products, ["product_type", "product_name"]
    )


def build_holding_steps(settings: Settings = DEFAULTS) -> dict[str, Step]:
    """Return the steps that transform raw holdings into silver holdings.

    Order matters. Rows with invalid products are dropped before IDs and profiles are imputed;
    rows with sentinel amounts are dropped afterwards, so they can still supply imputed values.
    """
    return (
        _build_typing_steps(settings)
        | _build_key_resolution_steps()
        | _build_enrichment_steps(settings)
    )


def _build_typing_steps(
    settings: Settings, layout: BucketLayout | None = None
) -> dict[str, Step]:
    rules = {
        "customer_id": partial(
            null_unless_matches, pattern=settings.customer_id_pattern
        ),
        **dict.fromkeys(["product_id", "customer_name"], F.trim),
        **dict.fromkeys(
            ["preferred_channel", "city", "gender", "marital_status"], trim_lower
        ),
        **dict.fromkeys(
            ["acquisition_date", "date_of_birth", "join_date"], listed_date
        ),
        **dict.fromkeys(
            ["total_account_balance", "total_liabilities", "income"], whole_amount
        ),
    }

    def deduplicate(df: DataFrame) -> DataFrame:
        return _deduplicate_by_max_text(df, HOLDINGS, "acquisition_date", layout)

    def standardize_columns(df: DataFrame) -> DataFrame:
        unlabelled_df = df.drop("product_type", "product_name")
        return materialize(
            standardize(unlabelled_df.withColumnRenamed("dob", "date_of_birth"), rules)
        )

    return {"deduplicate": deduplicate, "convert": standardize_columns}


def _build_key_resolution_steps() -> dict[str, Step]:
    def resolve_customer_ids(df: DataFrame) -> DataFrame:
        with_match_name = df.withColumn("match_name", F.upper("customer_name"))
        imputed_df = impute_key(
            with_match_name, "customer_id", ["match_name", "date_of_birth"], store=True
        )
        return drop_missing(imputed_df, ["customer_id"]).drop("match_name")

    return {
        "check_products": lambda df: drop_invalid_keys(
            df, "product_id", REJECTED_PRODUCTS
        ),
        "identify_customers": resolve_customer_ids,
    }


def _build_enrichment_steps(settings: Settings) -> dict[str, Step]:
    def impute_profiles(df: DataFrame) -> DataFrame:
        nullified_df = null_sentinels(df, PROFILE_ATTRIBUTES, settings.junk)
        imputed_df = fill_within_group(nullified_df, "customer_id", PROFILE_ATTRIBUTES)
        return fill_with_mode(imputed_df, "preferred_channel")

    return {
        "fill_profiles": impute_profiles,
        "check_amounts": lambda df: drop_sentinel_rows(df, REJECTED_AMOUNTS),
        "label_products": lambda df: label_products(df, settings),
    }


def _apply_steps(steps: Mapping[str, Step], df: DataFrame) -> DataFrame:
    for step in steps.values():
        df = step(df)
    return df


def refine_holdings(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Transform raw holdings to silver."""
    return _apply_steps(build_holding_steps(settings), raw)


def build_silver_campaigns(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Transform raw campaigns to silver. Manual patches override source values."""
    rules = {
        "name": F.trim,
        "launch_date": auto_date,
        "budget": whole_amount,
        "channel": trim_lower,
        "status": trim_lower,
    }
    return (
        _deduplicate_by_max_text(raw, CAMPAIGNS, "launch_date")
        .withColumnRenamed("campaign_name", "name")
        .transform(standardize, rules)
        .transform(patch_rows, "campaign_id", settings.campaign_patches)
    )


def refine_contacts(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Transform raw contacts to silver, imputing missing promotion types with the campaign's mode."""
    return _impute_contacts(materialize(_typed_contacts(raw, settings)))


def _impute_contacts(typed_df: DataFrame) -> DataFrame:
    valid_df = drop_missing(typed_df, RAW_KEYS[CONTACTS.name])
    return fill_with_group_mode(valid_df, "promotion_type", "campaign_id")


def _typed_contacts(
    raw: DataFrame, settings: Settings, layout: BucketLayout | None = None
) -> DataFrame:
    text_rules = {
        "customer_id": F.trim,
        "campaign_id": trim_upper,
        "promotion_type": trim_lower,
        "click_status": trim_lower,
    }
    return (
        _deduplicate_by_max_text(raw, CONTACTS, "sent_date", layout)
        .transform(
            standardize, {**text_rules, "sent_date": auto_date, "click_date": auto_date}
        )
        .transform(null_sentinels, text_rules.keys(), settings.junk)
    )


def _deduplicate_by_max_text(
    raw: DataFrame, feed: Feed, order_column: str, layout: BucketLayout | None = None
) -> DataFrame:
    keys = RAW_KEYS[feed.name]
    tie_breakers = [name for name in feed.columns if name not in (*keys, order_column)]
    return deduplicate_table(
        raw,
        keys,
        [F.desc_nulls_first(order_column), *tie_break_order(tie_breakers)],
        layout,
    )


class SilverTables(LayerTables):
    """The three silver tables, cleaned using the legacy rules and keyed by feed name.

    Builds that share ``layouts`` (also keyed by feed name) bucket each raw file only once.
    """

    layer_name = "silver"
    build_order = ([feed.name for feed in BASE_FEEDS],)
    feeds_of = {feed.name: [feed] for feed in BASE_FEEDS}

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        layouts: Layouts | None = None,
    ):
        super().__init__(spark, data_dir, settings)
        self.layouts = layouts or {}

    @property
    def holdings(self) -> DataFrame:
        """One row per raw (customer_id, product_id) pair."""
        return self[HOLDINGS.name]

    @property
    def portfolios(self) -> DataFrame:
        """Holdings without profile attributes, avoiding the shuffle needed to impute them."""
        steps = _build_enrichment_steps(self.settings)
        del steps["fill_profiles"]
        return self._stored_or(
            HOLDINGS.name, lambda: _apply_steps(steps, self._identified_holdings)
        ).drop(*PROFILE_ATTRIBUTES)

    @property
    def campaigns(self) -> DataFrame:
        """One row per raw campaign_id."""
        return self[CAMPAIGNS.name]

    @property
    def contacts(self) -> DataFrame:
        """One row per raw (customer_id, campaign_id) pair."""
        return self[CONTACTS.name]

    @property
    def responses(self) -> DataFrame:
        """Each contact's IDs and click data, available without imputing promotion types."""
        typed_df = self._stored_or(
            CONTACTS.name, lambda: _typed_contacts(self._raw(CONTACTS), self.settings)
        )
        return drop_missing(typed_df, RAW_KEYS[CONTACTS.name]).select(*RESPONSE_COLUMNS)

    def deduplicated(self, table: str) -> DataFrame:
        """Return the deduplicated rows (one per raw key) materialized while building the table."""
        match table:
            case HOLDINGS.name:
                return self._typed_holdings
            case CONTACTS.name:
                return self._typed_contacts
        return self[table]

    @cached_property
    def _typed_holdings(self) -> DataFrame:
        layout = self.layouts.get(HOLDINGS.name)
        return _apply_steps(
            _build_typing_steps(self.settings, layout), self._raw(HOLDINGS)
        )

    @cached_property
    def _typed_contacts(self) -> DataFrame:
        layout = self.layouts.get(CONTACTS.name)
        return materialize(_typed_contacts(self._raw(CONTACTS), self.settings, layout))

    @cached_property
    def _identified_holdings(self) -> DataFrame:
        return _apply_steps(_build_key_resolution_steps(), self._typed_holdings)

    def _derive(self, table: str) -> DataFrame:
        match table:
            case HOLDINGS.name:
                return _apply_steps(
                    _build_enrichment_steps(self.settings), self._identified_holdings
                )
            case CAMPAIGNS.name:
                return build_silver_campaigns(self._raw(CAMPAIGNS), self.settings)
            case CONTACTS.name:
                return _impute_contacts(self._typed_contacts)
        raise KeyError(table)


def silver_customer_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild silver holdings: deduplicate, cast types, repair IDs and impute missing values."""
    return SilverTables(spark, data_dir, settings).rebuild(HOLDINGS.name)


def silver_campaigns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild silver campaigns, applying the manual patches."""
    return SilverTables(spark, data_dir, settings).rebuild(CAMPAIGNS.name)


def silver_campaign_interactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild silver contacts: deduplicate, cast types and impute missing promotion types."""
    return SilverTables(spark, data_dir, settings).rebuild(CONTACTS.name)


def silver_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild all silver tables and report their bronze, deduplicated and final row counts."""
    silver = SilverTables(spark, data_dir, settings)
    stored_tables = silver.rebuild_all()
    stages = {
        "bronze_rows": {feed.name: feed.read(spark, data_dir) for feed in BASE_FEEDS},
        "deduplicated_rows": {
            table: silver.deduplicated(table) for table in stored_tables
        },
        "silver_rows": stored_tables,
    }
    tagged_df = union_all(
        df.select(F.lit(table).alias("table_name"), F.lit(stage).alias("stage"))
        for stage, tables in stages.items()
        for table, df in tables.items()
    )
    table_names_df = spark.tvf.explode(F.lit(list(stored_tables))).toDF("table_name")
    return (
        tagged_df.unionByName(table_names_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(*(F.count_if(F.col("stage") == stage).alias(stage) for stage in stages))
    )
