"""Live tables built from the holdings feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.dates import period_of
from bankmart.functions.numbers import count_true
from bankmart.plans.clean import holds_product
from bankmart.settings import BASIC_SAVER, DEFAULTS, PREMIUM_SAVER, Settings
from bankmart.sources.feeds import CONTACT_UPDATES, HOLDING_UPDATES, HOLDINGS
from bankmart.sources.merge_table import build_aggregate_rule
from bankmart.sources.storage import materialize
from bankmart.sources.tidy import normalize_feed, normalize_clicks
from bankmart.streaming.backfill import Backfill
from bankmart.streaming.runtime import (
    LiveTable,
    create_append_sink,
    create_merge_sink,
    deduplicate_stream,
)

_SAVER_PRODUCT_IDS = {"basic": BASIC_SAVER, "premium": PREMIUM_SAVER}


def live_upgrades(
    updates: DataFrame,
    baseline_holdings: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
) -> LiveTable:
    """Track when each customer first held both saver products.

    Customers who already hold both in the raw ``baseline_holdings`` are excluded. The streaming
    state stores the earliest delivery time per customer and saver product. An out-of-order record
    can only move the detection time earlier, so the merge keeps the minimum.
    """
    baseline_flags = materialize(
        _filter_saver_holdings(baseline_holdings, settings)
        .groupBy("customer_id")
        .agg(
            *(
                holds_product(product_id).alias(f"had_{saver}")
                for saver, product_id in _SAVER_PRODUCT_IDS.items()
            )
        )
    )
    first_deliveries = (
        _filter_saver_holdings(updates, settings, "delivered_at")
        .groupBy("customer_id")
        .agg(
            *(
                F.min(
                    F.when(F.col("product_id") == product_id, F.col("delivered_at"))
                ).alias(saver)
                for saver, product_id in _SAVER_PRODUCT_IDS.items()
            )
        )
    )

    def detect_upgrades(batch_df: DataFrame) -> DataFrame:
        not_in_baseline = {
            saver: ~F.col(f"had_{saver}").eqNullSafe(True)
            for saver in _SAVER_PRODUCT_IDS
        }
        added_at = [
            F.when(not_in_baseline[saver], F.col(saver)) for saver in _SAVER_PRODUCT_IDS
        ]
        num_added = count_true(map(F.isnotnull, added_at))
        num_required = count_true(not_in_baseline.values())
        return (
            batch_df.join(baseline_flags, "customer_id", "left")
            .filter((num_added > 0) & (num_added == num_required))
            .withColumns(
                {"detected_at": F.greatest(*added_at), "new_products": num_added}
            )
        )

    merge_rule = build_aggregate_rule(
        ["customer_id"], {"detected_at": "min", "new_products": "max"}
    )
    return create_merge_sink(
        first_deliveries, folder, merge_rule, settings, detect_upgrades
    )


def live_click_conversions(
    contact_updates: DataFrame,
    holding_updates: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
) -> LiveTable:
    """Join each click to the customer's acquisitions within the response window that follows it.

    Either side may arrive first. Dates are bucketed into periods as long as the response window,
    and the join key is customer and period. A click is therefore only compared with acquisitions
    in the same or next period, and high-volume customers are spread across tasks to reduce skew.
    """
    to_period = partial(period_of, within_days=settings.response_days)
    click_columns = ["customer_id", "campaign_id", "click_date"]
    acquisition_columns = ["customer_id", "product_id", "acquisition_date"]
    clicks = deduplicate_stream(
        normalize_clicks(contact_updates, settings, click_columns)
    )
    acquisitions = deduplicate_stream(
        normalize_feed(holding_updates, settings, acquisition_columns)
    )
    click_periods = F.array(
        to_period("acquisition_date") - 1, to_period("acquisition_date")
    )
    candidates = acquisitions.withColumn("period", F.explode(click_periods))
    lag_days = F.datediff("acquisition_date", "click_date")
    conversions = (
        clicks.withColumn("period", to_period("click_date"))
        .join(candidates, ["customer_id", "period"])
        .filter(lag_days.between(0, settings.response_days))
        .select(
            *click_columns,
            "product_id",
            "acquisition_date",
            lag_days.alias("days_to_acquire"),
        )
    )
    return create_append_sink(conversions, folder, settings)


def _filter_saver_holdings(
    raw_df: DataFrame, settings: Settings, *columns: str
) -> DataFrame:
    holdings = normalize_feed(raw_df, settings, ["customer_id", "product_id", *columns])
    return holdings.filter(F.col("product_id").isin(*_SAVER_PRODUCT_IDS.values()))


def stream_upgrades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the time each customer first held both saver products from holding updates."""
    backfill = Backfill(spark, data_dir, settings, "upgrades")
    updates = backfill.replay(HOLDING_UPDATES)
    baseline_holdings = HOLDINGS.read(spark, data_dir)
    return live_upgrades(
        updates, baseline_holdings, backfill.folder, settings
    ).catch_up()


def stream_click_conversions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill post-click acquisitions from contact and holding updates."""
    backfill = Backfill(spark, data_dir, settings, "click_conversions")
    contacts = backfill.replay(CONTACT_UPDATES)
    holdings = backfill.replay(HOLDING_UPDATES)
    return live_click_conversions(
        contacts, holdings, backfill.folder, settings
    ).catch_up()
