"""Gold layer: a star schema of four dimensions and two fact tables, built from silver.

Key constraints are declared but not enforced; ``key_audit`` reports violations.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.dates import date_key, date_key_text
from bankmart.functions.numbers import MONEY_TYPE, WIDE_MONEY_TYPE, rounded_quotient
from bankmart.functions.text import title_case
from bankmart.operators.audit import (
    audit_foreign_key,
    audit_primary_key,
    reconcile,
    count_table_rows,
    union_all,
)
from bankmart.operators.calendar import attach_date_keys, date_bounds, build_calendar
from bankmart.operators.skew import with_group_aggregates
from bankmart.plans.layers import LayerTables
from bankmart.plans.silver import Layouts, SilverTables
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import CAMPAIGNS, CONTACTS, HOLDINGS, PROFILE_ATTRIBUTES

PRIMARY_KEYS = {
    "dim_calendar": "date_key",
    "dim_campaign": "campaign_id",
    "dim_product": "product_id",
    "dim_customer": "customer_id",
}
FACT_DIMENSIONS = {
    "fact_campaign_interaction": ("dim_campaign", "dim_customer"),
    "fact_product_acquisition": ("dim_product", "dim_customer"),
}

_MONDAY = 1


def build_calendar_dimension(
    holdings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per day, from the earliest birth date to a year from today.

    Existing consumers rely on two quirks: ``is_weekend`` flags Mondays, and ``month_name`` and
    ``day_name`` are swapped. The clean layer's calendar has neither.
    """
    return build_calendar(
        date_bounds(holdings, "date_of_birth", settings.today)
    ).withColumns(
        {
            "is_weekend": F.col("day_of_week") == _MONDAY,
            "month_name": F.col("day_name"),
            "day_name": F.col("month_name"),
        }
    )


def build_campaign_dimension(campaigns: DataFrame) -> DataFrame:
    """Return one row per silver campaign. ``launch_date_key`` may fall outside the calendar."""
    return campaigns.select(
        "campaign_id",
        F.col("name").alias("campaign_name"),
        date_key(F.col("launch_date")).alias("launch_date_key"),
        F.col("budget").cast(WIDE_MONEY_TYPE),
        *_title_case_columns("channel", "status"),
    )


def build_product_dimension(holdings: DataFrame) -> DataFrame:
    """Return the distinct products that appear in the holdings."""
    columns = ("product_id", "product_type", "product_name")
    return (
        holdings.select(*columns)
        .distinct()
        .select(*_title_case_columns(*columns))
        .distinct()
    )


def build_customer_dimension(holdings: DataFrame) -> DataFrame:
    """Return distinct profiles with customer totals; conflicting profiles yield multiple rows."""
    aggregates = {
        "assets": F.sum("total_account_balance"),
        "liabilities": F.sum("total_liabilities"),
        "income_sum": F.sum("income"),
        "income_count": F.count("income"),
    }
    profiles = (
        with_group_aggregates(holdings, "customer_id", aggregates)
        .select(
            "customer_id",
            *aggregates,
            *_title_case_columns(*PROFILE_ATTRIBUTES),
            "date_of_birth",
            "join_date",
        )
        .distinct()
    )
    mean_income = rounded_quotient(F.col("income_sum"), F.col("income_count"), 2)
    return profiles.select(
        *_title_case_columns("customer_id"),
        "customer_name",
        F.col("assets").try_cast(MONEY_TYPE).alias("total_assets"),
        F.col("liabilities").try_cast(MONEY_TYPE).alias("total_liabilities"),
        "preferred_channel",
        date_key_text(F.col("date_of_birth")).alias("date_of_birth_key"),
        "city",
        "gender",
        mean_income.cast(MONEY_TYPE).alias("income"),
        date_key_text(F.col("join_date")).alias("join_date_key"),
        "marital_status",
    )


def build_contact_fact(contacts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per silver contact, with date keys for the sent and click dates."""
    date_key_columns = {"sent_date": "sent_date_key", "click_date": "click_date_key"}
    return attach_date_keys(contacts, calendar, date_key_columns).select(
        "campaign_id",
        "customer_id",
        *date_key_columns.values(),
        *_title_case_columns("promotion_type", "click_status"),
    )


def build_acquisition_fact(holdings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per silver holding, with its acquisition date key."""
    with_date_key = attach_date_keys(
        holdings, calendar, {"acquisition_date": "acquisition_date_key"}
    )
    return with_date_key.select(
        *_title_case_columns("product_id", "customer_id"), "acquisition_date_key"
    )


@cache
def _title_case_columns(*names: str) -> tuple[Column, ...]:
    return tuple(title_case(F.col(name)).alias(name) for name in names)


class StarSchema(LayerTables):
    """The gold dimension and fact tables, with their source tables exposed as ``silver``."""

    layer_name = "gold"
    build_order = (list(PRIMARY_KEYS), list(FACT_DIMENSIONS))
    feeds_of = {
        **dict.fromkeys([*PRIMARY_KEYS, *FACT_DIMENSIONS], [HOLDINGS]),
        "dim_campaign": [CAMPAIGNS],
        "fact_campaign_interaction": [CONTACTS, HOLDINGS],
    }
    dated = {"dim_calendar", *FACT_DIMENSIONS}

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        layouts: Layouts | None = None,
    ):
        super().__init__(spark, data_dir, settings)
        self.silver = SilverTables(spark, data_dir, settings, layouts)

    @property
    def responses(self) -> DataFrame:
        """The contact fact's IDs and click status, available without the calendar join."""
        id_columns = ("campaign_id", "customer_id")
        return self._stored_or(
            "fact_campaign_interaction",
            lambda: self.silver.responses.select(
                *id_columns, *_title_case_columns("click_status")
            ),
        ).select(*id_columns, "click_status")

    @property
    def ownerships(self) -> DataFrame:
        """The acquisition fact's product and customer IDs, available without the calendar join."""
        id_columns = ("product_id", "customer_id")
        return self._stored_or(
            "fact_product_acquisition",
            lambda: self.silver.portfolios.select(*_title_case_columns(*id_columns)),
        ).select(*id_columns)

    def rebuild_all(self) -> dict[str, DataFrame]:
        """Rebuild the dimensions and then the facts from stored silver tables."""
        self.silver.ensure_stored()
        return super().rebuild_all()

    def ensure_stored(self) -> None:
        """Build missing or stale tables, first in silver and then in gold."""
        self.silver.ensure_stored()
        super().ensure_stored()

    def _derive(self, table: str) -> DataFrame:
        match table:
            case "dim_calendar":
                return build_calendar_dimension(self.silver.portfolios, self.settings)
            case "dim_campaign":
                return build_campaign_dimension(self.silver.campaigns)
            case "dim_product":
                return build_product_dimension(self.silver.portfolios)
            case "dim_customer":
                return build_customer_dimension(self.silver.holdings)
            case "fact_campaign_interaction":
                return build_contact_fact(self.silver.contacts, self["dim_calendar"])
            case "fact_product_acquisition":
                return build_acquisition_fact(
                    self.silver.portfolios, self["dim_calendar"]
                )
        raise KeyError(table)


def dim_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the calendar dimension."""
    return StarSchema(spark, data_dir, settings).rebuild("dim_calendar")


def dim_campaign(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the campaign dimension."""
    return StarSchema(spark, data_dir, settings).rebuild("dim_campaign")


def dim_product(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the product dimension."""
    return StarSchema(spark, data_dir, settings).rebuild("dim_product")


def dim_customer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the customer dimension."""
    return StarSchema(spark, data_dir, settings).rebuild("dim_customer")


def fact_campaign_interaction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the contact fact table."""
    return StarSchema(spark, data_dir, settings).rebuild("fact_campaign_interaction")


def fact_product_acquisition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the acquisition fact table."""
    return StarSchema(spark, data_dir, settings).rebuild("fact_product_acquisition")


def gold_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the star schema from stored silver tables and return each table's row count."""
    return count_table_rows(StarSchema(spark, data_dir, settings).rebuild_all())


def key_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count null and duplicate primary keys, and fact rows with no matching dimension row."""
    gold = StarSchema(spark, data_dir, settings)
    facts = {
        "fact_campaign_interaction": gold.responses,
        "fact_product_acquisition": gold.ownerships,
    }
    checks = [
        audit_primary_key("silver_campaigns", gold.silver.campaigns, "campaign_id")
    ]
    checks += [
        audit_primary_key(table, gold[table], key)
        for table, key in PRIMARY_KEYS.items()
    ]
    checks += [
        audit_foreign_key(fact, facts[fact], gold[dimension], PRIMARY_KEYS[dimension])
        for fact, dimensions in FACT_DIMENSIONS.items()
        for dimension in dimensions
    ]
    return union_all(checks)


def gold_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile control totals between stored silver and gold tables to detect lost or added data.

    A mismatch in holdings, contacts, clicks or budget means gold is stale. Dates outside the calendar
    get a null key, and customers with multiple profiles inflate the customer count and total assets.
    """
    gold = StarSchema(spark, data_dir, settings)
    gold.ensure_stored()
    silver = gold.silver
    row_count = F.count("*")
    click_status = F.col("click_status")
    acquisition_metrics = {
        "holdings": (row_count, row_count),
        "dated_holdings": (
            F.count("acquisition_date"),
            F.count("acquisition_date_key"),
        ),
    }
    contact_metrics = {
        "contacts": (row_count, row_count),
        "dated_contacts": (F.count("sent_date"), F.count("sent_date_key")),
        "clicks": (
            F.count_if(click_status == "yes"),
            F.count_if(click_status == "Yes"),
        ),
    }
    customer_metrics = {
        "customers": (F.count_distinct("customer_id"), row_count),
        "assets": (F.sum("total_account_balance"), F.sum("total_assets")),
    }
    campaign_metrics = {"budget": (F.sum("budget"), F.sum("budget"))}
    return union_all(
        [
            reconcile(
                silver.holdings, gold["fact_product_acquisition"], acquisition_metrics
            ),
            reconcile(
                silver.contacts, gold["fact_campaign_interaction"], contact_metrics
            ),
            reconcile(silver.holdings, gold["dim_customer"], customer_metrics),
            reconcile(silver.campaigns, gold["dim_campaign"], campaign_metrics),
        ]
    )
