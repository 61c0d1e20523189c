"""Upsert and streaming results must not depend on batching, ordering, replays or restarts."""

from pathlib import Path

import pytest
from bankmart.plans.updates import split_update_batches
from bankmart.sources.feeds import CONTACT_UPDATES, CONTACTS, HOLDING_UPDATES
from bankmart.streaming.contacts import stream_bronze_contacts, stream_daily_contacts
from tests.builders import (
    make_update,
    make_feed_df,
    holding,
    upload,
    write_parquet_file,
)
from tests.hostile import generate_fuzz_tables


@pytest.fixture(scope="module")
def tables():
    """Return fuzzed feeds whose contact history is derived from the contact updates."""
    feeds = generate_fuzz_tables(seed=2)
    feeds["customer_products"] = feeds["customer_products"][:80]
    feeds["campaign_interactions"] = [
        {name: record[name] for name in CONTACTS.columns}
        for record in feeds["contact_updates"]
    ]
    feeds["landing_lines"] = [
        line
        for n in (0, 1)
        for line in upload(CONTACTS.name, f"{n}.csv", "header", "same", str(n))
    ]
    return feeds


def deliver_batch(inbox: Path, tables: dict, batch_id: int) -> None:
    """Write every other record, so duplicates and matching records arrive in separate batches."""
    for feed in (CONTACT_UPDATES, HOLDING_UPDATES):
        write_parquet_file(
            inbox / feed.name / f"{batch_id}.parquet",
            feed,
            tables[feed.name][batch_id::2],
        )
    (inbox / CONTACTS.name).mkdir(exist_ok=True)
    (inbox / CONTACTS.name / f"{batch_id}.csv").write_text(
        f"header\nsame\n{batch_id}\n"
    )


@pytest.mark.parametrize(
    ("hours", "sizes"), [([0, 1, 2, 3, 6], [2, 2, 1]), ([4, 4], [0, 0, 2])]
)
def test_every_update_is_in_exactly_one_batch(spark, hours, sizes):
    records = [make_update(n, hour, holding(1, "P001")) for n, hour in enumerate(hours)]
    batches = split_update_batches(make_feed_df(spark, HOLDING_UPDATES, records), 3)
    assert [batch.count() for batch in batches] == sizes
