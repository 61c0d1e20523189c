"""Test the monthly snapshot's partition sizing and edge-case handling on synthetic data."""

import math
import os
import re
from datetime import date

import pytest

from bankmart import Settings
from bankmart.plans.snapshots import customer_month_snapshot
from bankmart.sources.feeds import CONTACTS
from bankmart.sources.warehouse import Layer
from tests.builders import contact, customer, holding, write_feeds
from tests.compare import assert_same_rows


@pytest.fixture
def steps(spark, hostile_dir, monkeypatch, capsys):
    """Return the snapshot's physical plan, with bytes per task scaled down for a tiny feed."""
    monkeypatch.setattr(
        "bankmart.operators.skew._STORED_BYTES_PER_TASK", 10, raising=False
    )
    monkeypatch.setattr(Layer, "replace", lambda layer, table, df: df)
    customer_month_snapshot(spark, hostile_dir).explain()
    return capsys.readouterr().out


def test_no_sort_window_aggregate_or_shuffle_after_gap_fill(steps):
    downstream_plan, explode_node, _ = steps.partition("Generate explode")
    assert explode_node and not re.search(
        "Sort|Window|Aggregate|Exchange", downstream_plan
    )


def test_partition_count_scales_with_feed_size(steps, hostile_dir):
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", steps
    )
    assert len(partition_counts) == steps.count("Exchange")
    assert min(map(int, partition_counts)) >= math.ceil(
        os.path.getsize(CONTACTS.path(hostile_dir)) / 10
    )


def test_totals_forward_fill_inactive_months_despite_nulls_and_duplicates(
    spark, tmp_path
):
    holdings = [
        *[holding(1, "P001", acquisition_date="5/6/1990")] * 2,
        holding(1, "P002", acquisition_date="28/2/2023"),
        holding(1, "P003"),
        holding(2, "P001", acquisition_date="1/1/2023", join_date="31/3/2023"),
        holding(2, "P002", acquisition_date="1/4/2023", join_date="1/5/2023"),
        holding(3, "P001", join_date="1/4/2023"),
        holding(None, "P001", acquisition_date="1/1/2023"),
    ]
    click_fields = {
        "sent_date": "9/2/2023",
        "click_status": "yes",
        "click_date": "31/12/2022",
    }
    contacts = [
        *(contact(customer_id, "A", **click_fields) for customer_id in (1, 1, 9, None)),
        contact(1, None, **click_fields),
        contact(2, "A", click_status="yes"),
    ]
    data_dir = write_feeds(
        tmp_path, customer_products=holdings, campaign_interactions=contacts
    )
    expected = [
        (customer(1), date(2023, 1, 31), 1, 0, 0, 0, 31),
        (customer(1), date(2023, 2, 28), 2, 1, 1, 0, 59),
        (customer(1), date(2023, 3, 31), 2, 0, 0, 0, 90),
        (customer(2), date(2023, 3, 31), 1, 0, 0, 0, None),
    ]
    assert_same_rows(
        customer_month_snapshot(spark, data_dir, Settings(date(2023, 3, 2))), expected
    )
