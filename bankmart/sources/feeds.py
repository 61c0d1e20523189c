"""Raw feeds from the bank's source systems, with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Feed:
    """A raw table, stored in a data directory as ``<name>.parquet``."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return self.schema.fieldNames()

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw table with its declared schema and no transformations."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


def _build_string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _build_update_schema(feed: Feed) -> StructType:
    envelope = (
        StructType()
        .add("update_id", LongType())
        .add("delivered_at", TimestampNTZType())
    )
    return StructType(envelope.fields + feed.schema.fields)


HOLDINGS = Feed(
    "customer_products",
    _build_string_schema(
        "product_id",
        "product_type",
        "product_name",
        "acquisition_date",
        "customer_id",
        "customer_name",
        "total_account_balance",
        "total_liabilities",
        "preferred_channel",
        "dob",
        "city",
        "gender",
        "income",
        "join_date",
        "marital_status",
    ),
)
CAMPAIGNS = Feed(
    "campaigns",
    _build_string_schema(
        "campaign_id", "campaign_name", "launch_date", "budget", "channel", "status"
    ),
)
CONTACTS = Feed(
    "campaign_interactions",
    _build_string_schema(
        "customer_id",
        "campaign_id",
        "promotion_type",
        "sent_date",
        "click_status",
        "click_date",
    ),
)
BASE_FEEDS = (HOLDINGS, CAMPAIGNS, CONTACTS)

HOLDOUTS = Feed(
    "campaign_holdouts",
    _build_string_schema("customer_id", "campaign_id", "planned_date"),
)

HOLDING_UPDATES = Feed("holding_updates", _build_update_schema(HOLDINGS))
CONTACT_UPDATES = Feed("contact_updates", _build_update_schema(CONTACTS))

UPLOAD_ARCHIVE = Feed(
    "landing_lines",
    StructType()
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("feed", StringType())
    .add("uploaded_at", TimestampNTZType())
    .add("line_text", StringType()),
)
ALL_FEEDS = (*BASE_FEEDS, HOLDOUTS, HOLDING_UPDATES, CONTACT_UPDATES, UPLOAD_ARCHIVE)

# Customer-level string attributes, denormalized onto each holding.
PROFILE_ATTRIBUTES = (
    "customer_name",
    "preferred_channel",
    "city",
    "gender",
    "marital_status",
)

# Amounts at holding level rather than customer level.
BALANCE_COLUMNS = ("total_account_balance", "total_liabilities")

# Campaign response columns: the contact's keys and click outcome.
RESPONSE_COLUMNS = ("customer_id", "campaign_id", "click_status", "click_date")
