"""Campaign attribution, conversion funnel and cost-per-conversion reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankmart.functions.dates import period_of
from bankmart.operators.joins import skew_aware_join
from bankmart.operators.ranking import deduplicate
from bankmart.operators.timelines import as_of_join
from bankmart.plans.clean import CleanTables
from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import CONTACTS
from bankmart.sources.tidy import is_click, normalize_clicks

# Half-life of a click's weight in the time-decay attribution model.
HALF_LIFE_DAYS = 7


def attribute_to_last_click(
    holdings: DataFrame, raw_contacts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each clean holding to the campaign last clicked within the lookback window."""
    clicks = normalize_clicks(
        raw_contacts, settings, ["customer_id", "campaign_id", "click_time"]
    )
    latest_daily_clicks = deduplicate(
        clicks.withColumn("click_date", F.col("click_time").cast("date")),
        ["customer_id", "click_date"],
        [F.desc("click_time"), F.asc("campaign_id")],
    )
    acquisitions = holdings.select("customer_id", "product_id", "acquisition_date")
    return as_of_join(
        acquisitions,
        latest_daily_clicks.drop("click_time"),
        key="customer_id",
        day="acquisition_date",
        event_day="click_date",
        within_days=settings.response_days,
    ).select(
        *acquisitions.columns,
        "campaign_id",
        F.datediff("acquisition_date", "click_date").alias("days_since_click"),
    )


def join_prior_clicks(
    holdings: DataFrame, clicks: DataFrame, within_days: int
) -> DataFrame:
    """Join each holding to its customer's clicks from 0 to ``within_days`` days before acquisition.

    The range join bins dates into periods as long as the lookback window. A holding is compared
    only with clicks in the same or previous period, spreading high-volume customers across tasks.
    """
    acquisition_period = period_of("acquisition_date", within_days)
    binned_holdings = holdings.withColumn(
        "period", F.explode(F.array(acquisition_period - 1, acquisition_period))
    )
    binned_clicks = clicks.withColumn("period", period_of("click_date", within_days))
    return skew_aware_join(
        binned_holdings, binned_clicks, ["customer_id", "period"], "inner"
    ).filter(F.datediff("acquisition_date", "click_date").between(0, within_days))


def allocate_attribution_credit(
    holdings: DataFrame, raw_contacts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each campaign's ``assisted`` acquisitions and credit under four attribution models.

    Each model (first-click, last-click, linear and time-decay) splits one credit per acquisition
    among the campaigns clicked within the lookback window. Campaigns clicked on the same day tie.
    """
    clicks = normalize_clicks(
        raw_contacts, settings, ["customer_id", "campaign_id", "click_date"]
    )
    lag_days = F.datediff("acquisition_date", "click_date")
    touchpoints = (
        join_prior_clicks(holdings, clicks.distinct(), settings.response_days)
        .groupBy("customer_id", "product_id", "campaign_id")
        .agg(F.min(lag_days).alias("shortest"), F.max(lag_days).alias("longest"))
    )
    acquisition_window = Window.partitionBy("customer_id", "product_id")
    min_lag = F.col("shortest")
    max_lag = F.col("longest")
    weights = {
        "first_click_credit": (max_lag == F.max(max_lag).over(acquisition_window)).cast(
            "double"
        ),
        "last_click_credit": (min_lag == F.min(min_lag).over(acquisition_window)).cast(
            "double"
        ),
        "even_credit": F.lit(1.0),
        "decayed_credit": F.pow(0.5, min_lag / HALF_LIFE_DAYS),
    }
    return (
        touchpoints.withColumns(weights)
        .withColumns(
            {
                model: F.col(model) / F.sum(model).over(acquisition_window)
                for model in weights
            }
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("assisted"),
            *(F.sum(model).alias(model) for model in weights),
        )
    )


def compute_funnel_counts(
    contacts: DataFrame, holdings: DataFrame, response_days: int
) -> DataFrame:
    """Count the customers who were contacted, clicked and converted in each campaign.

    Acquisition dates (at most one per product) are collected into one array per customer to avoid
    join fan-out.
    """
    acquisition_dates = holdings.groupBy("customer_id").agg(
        F.collect_set("acquisition_date").alias("days")
    )
    has_conversion = F.exists(
        "days", lambda day: F.datediff(day, "click_date").between(0, response_days)
    )
    return (
        contacts.join(acquisition_dates, "customer_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("contacted"),
            F.count_if(is_click()).alias("clicked"),
            F.count_if(is_click() & has_conversion).alias("converted"),
        )
    )


def campaign_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report last-click campaign attribution for each acquisition, within the lookback window."""
    holdings = CleanTables(spark, data_dir, settings).portfolios
    return attribute_to_last_click(holdings, CONTACTS.read(spark, data_dir), settings)


def multi_touch_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split acquisition credit among recently clicked campaigns to compare first and last touch."""
    holdings = CleanTables(spark, data_dir, settings).portfolios
    return allocate_attribution_credit(
        holdings, CONTACTS.read(spark, data_dir), settings
    )


def campaign_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each campaign's funnel counts, cost per click and cost per conversion."""
    tables = CleanTables(spark, data_dir, settings)
    counts = compute_funnel_counts(
        tables.responses, tables.portfolios, settings.response_days
    )
    budget = F.col("budget").cast("double")
    return (
        tables.campaigns.select("campaign_id", "budget")
        .join(counts, "campaign_id", "left")
        .fillna(0, ["contacted", "clicked", "converted"])
        .withColumn("cost_per_click", F.try_divide(budget, "clicked"))
        .withColumn("cost_per_conversion", F.try_divide(budget, "converted"))
    )
