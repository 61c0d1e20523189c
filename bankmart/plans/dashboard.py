"""Datasets for the card promotion, click-through and upgrade dashboards.

Tiles read the star schema as is, so a customer with multiple profile rows appears once per row.
"""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.dates import completed_years, date_from_key
from bankmart.functions.numbers import percentage
from bankmart.operators.audit import count_table_rows
from bankmart.operators.calendar import null_outside_calendar
from bankmart.operators.joins import (
    find_keys_with_all_items,
    skew_aware_join,
    star_join,
)
from bankmart.operators.metrics import count_matches_by_group
from bankmart.operators.skew import hot_keys, salted_lookup
from bankmart.plans.gold import StarSchema
from bankmart.settings import BASIC_SAVER, DEFAULTS, PREMIUM_SAVER, Settings
from bankmart.sources.feeds import BASE_FEEDS
from bankmart.sources.warehouse import Layer

# The product types queried by the two count tiles. The second type matches no product.
CARD_TYPE = "Term Credit Card"
CREDIT_CARD_TYPES = (CARD_TYPE, "Credit Card")

_CLICKED = "Yes"
_PROFILE_COLUMNS = (
    "customer_id",
    "age",
    "gender",
    "income",
    "customer_duration",
    "marital_status",
)


class Dashboard:
    """Builds all dashboard tiles from the same snapshot of the star schema."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self._star = StarSchema(spark, data_dir, settings)
        self._layer = Layer(spark, settings.warehouse, "dashboard")
        self._today = settings.today

    def publish(self) -> dict[str, DataFrame]:
        """Rebuild and overwrite every tile from the stored gold tables."""
        self._star.ensure_stored()
        tiles = {
            "card_acquisitions": partial(self.acquisitions, CARD_TYPE),
            "card_acquisition_count": partial(
                self.acquisition_counts, CREDIT_CARD_TYPES
            ),
            "card_holder_profile": partial(self.holder_profiles, CARD_TYPE),
            "click_status_by_customer": self.click_statuses,
            "click_through_ratio": self.click_through,
            "clicker_profile": self.clicker_profiles,
            "product_acquisitions": self.acquisitions,
            "upgraded_customers": self.upgraders,
            "upgraded_profile": self.upgrader_profiles,
        }
        manifest = self._star.manifest(BASE_FEEDS, is_dated=True)
        return self._layer.replace_all(
            tiles, lambda tile: tiles[tile](), lambda _: manifest
        )

    def acquisitions(self, *product_types: str) -> DataFrame:
        """Return the date and city of each acquisition, optionally filtered by product type."""
        star = self._star
        facts = star_join(
            star["fact_product_acquisition"], {"product_id": star["dim_product"]}
        )
        if product_types:
            facts = facts.filter(F.col("product_type").isin(*product_types))
        acquisition_date = date_from_key(F.col("acquisition_date_key"))
        return self._with_customers(facts).select(
            acquisition_date.alias("full_date"), "city"
        )

    def acquisition_counts(self, product_types: Sequence[str]) -> DataFrame:
        """Return the ``acquisitions`` row count for each product type, including zero counts.

        Each holding is weighted by its customer's profile count to avoid join fan-out.
        """
        profile_counts = self._star["dim_customer"].groupBy("customer_id").count()
        product_type = F.col("product_type")
        row_weight = F.coalesce("count", F.lit(1))
        weights = {
            name: F.when(product_type == name, row_weight) for name in product_types
        }
        return (
            skew_aware_join(self._owned(product_types), profile_counts, ["customer_id"])
            .agg(
                *(
                    F.zeroifnull(F.sum(weight)).alias(name)
                    for name, weight in weights.items()
                )
            )
            .unpivot([], None, "product_type", "acquisitions")
        )

    def holder_profiles(self, product_type: str) -> DataFrame:
        """Return the demographics of customers who hold a product of the given type."""
        holders = self._owned([product_type]).select("customer_id")
        return self._profiles_of(holders).select(*_PROFILE_COLUMNS)

    def click_statuses(self) -> DataFrame:
        """Return the customer id and click status of each contact."""
        customers = self._star["dim_customer"].select(
            F.upper("customer_id").alias("customer_id")
        )
        skewed_keys = [customer_id.upper() for customer_id in self._busy_customers]
        contacts = salted_lookup(
            self._star.responses, customers, "customer_id", skewed_keys
        )
        return contacts.select("customer_id", "click_status")

    def click_through(self) -> DataFrame:
        """Return each campaign's click-through rate as a percentage; null if it had no clicks."""
        clicked = F.col("click_status") == _CLICKED
        counts = count_matches_by_group(
            self._star.responses, ["campaign_id"], clicked, "contacts", "clicks"
        )
        ratio = percentage(F.nullifzero("clicks"), F.col("contacts"))
        return counts.join(self._star["dim_campaign"], "campaign_id", "left").select(
            "campaign_id", "campaign_name", ratio.alias("click_through_ratio")
        )

    def clicker_profiles(self) -> DataFrame:
        """Return the demographics of the customers who clicked each campaign."""
        clicks = self._star.responses.filter(
            F.col("click_status") == _CLICKED
        ).distinct()
        enriched = skew_aware_join(clicks, self._star["dim_campaign"], ["campaign_id"])
        return self._with_ages(self._with_customers(enriched)).select(
            "campaign_name", *_PROFILE_COLUMNS
        )

    def upgraders(self) -> DataFrame:
        """Return customers who hold both saver products, regardless of acquisition order."""
        holdings = self._star.ownerships
        return find_keys_with_all_items(
            holdings, "customer_id", "product_id", [BASIC_SAVER, PREMIUM_SAVER]
        )

    def upgrader_profiles(self) -> DataFrame:
        """Return the demographics and city of customers who hold both saver products."""
        return self._profiles_of(self.upgraders()).select(
            "customer_id",
            "age",
            "gender",
            "income",
            "city",
            "customer_duration",
            "marital_status",
        )

    def _owned(self, product_types: Sequence[str]) -> DataFrame:
        products = self._star["dim_product"].filter(
            F.col("product_type").isin(*product_types)
        )
        return skew_aware_join(self._star.ownerships, products, ["product_id"], "inner")

    @cached_property
    def _busy_customers(self) -> list[str]:
        """Hot customer ids: many holdings, and possibly many profiles, cause high join fan-out."""
        return hot_keys(self._star.ownerships, "customer_id", multiplied=True)

    def _with_customers(self, facts: DataFrame) -> DataFrame:
        return salted_lookup(
            facts, self._star["dim_customer"], "customer_id", self._busy_customers
        )

    def _profiles_of(self, customers: DataFrame) -> DataFrame:
        profiles = skew_aware_join(
            self._star["dim_customer"], customers, ["customer_id"], "left_semi"
        )
        return self._with_ages(profiles)

    def _with_ages(self, profiles: DataFrame) -> DataFrame:
        """Add the customer's age as both ``age`` and ``customer_duration``.

        The tiles have always shown age as ``customer_duration``, whereas the reports use tenure.
        """
        age = completed_years(F.col("born"), self._today)
        return (
            profiles.withColumn("born", date_from_key(F.col("date_of_birth_key")))
            .transform(null_outside_calendar, self._star["dim_calendar"], ["born"])
            .withColumns({"age": age, "customer_duration": age})
        )


def card_acquisitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the date and city of each credit card acquisition."""
    return Dashboard(spark, data_dir, settings).acquisitions(CARD_TYPE)


def card_acquisition_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the acquisitions for the two card count tiles."""
    return Dashboard(spark, data_dir, settings).acquisition_counts(CREDIT_CARD_TYPES)


def card_holder_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List age, gender, income and marital status of the credit card holders."""
    return Dashboard(spark, data_dir, settings).holder_profiles(CARD_TYPE)


def click_status_by_customer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the customer and click status of each contact."""
    return Dashboard(spark, data_dir, settings).click_statuses()


def click_through_ratio(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each campaign's click-through rate as a percentage of its contacts."""
    return Dashboard(spark, data_dir, settings).click_through()


def clicker_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the demographics of the customers who clicked each campaign."""
    return Dashboard(spark, data_dir, settings).clicker_profiles()


def product_acquisitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the date and city of every acquisition."""
    return Dashboard(spark, data_dir, settings).acquisitions()


def upgraded_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the customers who hold both the basic and premium saver products."""
    return Dashboard(spark, data_dir, settings).upgraders()


def upgraded_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the demographics and city of customers who hold both saver products."""
    return Dashboard(spark, data_dir, settings).upgrader_profiles()


def dashboard_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish all nine tiles to the dashboard layer and return row counts per tile."""
    return count_table_rows(
        Dashboard(spark, data_dir, settings).publish(), label="tile"
    )
