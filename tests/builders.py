"""Builders for raw test data. All names, dates and amounts are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankmart.sources.feeds import ALL_FEEDS, Feed

MARCH = datetime(2025, 3, 1)


def customer(number: int) -> str:
    """Format a number as a valid customer id."""
    return f"C{number:09d}"


def holding(
    customer_ref: int | str | None, product: str | None, **fields: str | None
) -> dict:
    """Build a raw holding record. Omitted fields are null."""
    return {
        "customer_id": _to_customer_id(customer_ref),
        "product_id": product,
        **fields,
    }


def contact(
    customer_ref: int | str | None, campaign: str | None, **fields: str | None
) -> dict:
    """Build a raw contact record. Omitted fields are null."""
    return {
        "customer_id": _to_customer_id(customer_ref),
        "campaign_id": campaign,
        **fields,
    }


def make_update(update_id: int, hour: int, record: dict) -> dict:
    """Build an update record delivered ``hour`` hours after the start of March."""
    return {
        "update_id": update_id,
        "delivered_at": MARCH + timedelta(hours=hour),
        **record,
    }


def upload(feed: str, file_name: str, *lines: str) -> list[dict]:
    """Build the archive rows for an uploaded file, one per line."""
    metadata = {"feed": feed, "file_name": file_name, "uploaded_at": MARCH}
    return [
        {**metadata, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, start=1)
    ]


def make_feed_df(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from raw rows using the feed's schema."""
    return spark.createDataFrame(_to_arrow_table(feed.schema, rows), feed.schema)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(struct, [dict(zip(struct.names, r)) for r in rows]), struct
    )


def write_parquet_file(path: Path, feed: Feed, rows: list[dict]) -> None:
    """Write raw rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(feed.schema, rows), path)


def write_feeds(data_dir: Path, **tables: list[dict]) -> str:
    """Write every feed to ``data_dir`` and return its path. Omitted tables are written empty."""
    for feed in ALL_FEEDS:
        write_parquet_file(
            Path(feed.path(str(data_dir))), feed, tables.pop(feed.name, [])
        )
    assert not tables, f"no such tables: {list(tables)}"
    return str(data_dir)


def _to_customer_id(customer_ref: int | str | None) -> str | None:
    return customer(customer_ref) if isinstance(customer_ref, int) else customer_ref


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    assert all(row.keys() <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
