"""Check that physical plans and partitioning scale to large and skewed data."""

import re
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bankmart import Settings
from bankmart.jobs import find_jobs
from bankmart.operators import ranking
from bankmart.operators.imputation import (
    MAX_BROADCAST_BYTES,
    estimate_mode_bytes,
    fill_with_group_mode,
    fill_within_group,
    impute_key,
)
from bankmart.operators.joins import skew_aware_join
from bankmart.operators.ranking import BucketLayout, deduplicate, deduplicate_table
from bankmart.operators.skew import hot_keys, salted_lookup
from bankmart.plans import refresh
from bankmart.plans.clean import CleanTables
from bankmart.plans.refresh import TableSnapshot, warehouse_refresh
from bankmart.plans.silver import SilverTables
from bankmart.reports.acquisitions import build_product_pairs
from bankmart.reports.clicks import clicker_summary, contact_fatigue
from bankmart.reports.conversions import join_prior_clicks
from bankmart.sources import buckets, storage
from bankmart.sources.feeds import BASE_FEEDS, CONTACT_UPDATES, HOLDING_UPDATES
from tests.builders import contact, make_df, holding, write_feeds
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows

LAZY_JOBS = [
    "clicker_profile",
    "click_through_ratio",
    "campaign_attribution",
    "campaign_funnel",
    "card_target_list",
    "contact_audit",
    "contact_fatigue",
    "daily_acquisition_series",
    "fill_missing_attributes",
    "fuzzy_id_recovery",
    "approx_audience_overlap",
    "product_affinity",
]


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan (post-AQE once collected)."""

    def explain(df):
        df.explain()
        initial_plan_pattern = r"(?m)^(.*)\+- == Initial Plan ==\n(?:\1   .*\n)*"
        return re.sub(initial_plan_pattern, "", capsys.readouterr().out)

    return explain


@pytest.fixture
def skewed(spark, set_conf):
    """Return a DataFrame with half its rows on one key.

    Disables auto-broadcast and lowers the AQE thresholds to simulate a large table.
    """
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
        }
    )
    row_id = F.col("id")
    return spark.range(0, 60_000, 1, 8).select(
        F.when(row_id % 2 == 0, -1).otherwise(row_id).alias("key"),
        F.when(row_id % 3 == 0, row_id).alias("value"),
        F.md5(row_id.cast("string")).alias("payload"),
    )


def test_skew_join_splits_hot_key_despite_downstream_group_by(skewed, plan):
    min_df = skewed.groupBy("key").agg(F.min("value").alias("lowest"))
    joined_df = skew_aware_join(skewed, min_df, ["key"])
    result_df = joined_df.groupBy("key").agg(F.count("lowest"), F.max("payload"))
    assert {row[0]: row[1] for row in result_df.collect()}[-1] == 30_000
    assert "skew=true" in plan(result_df)


def test_hot_keys_returns_only_skewed_keys(skewed):
    assert hot_keys(skewed, "key") == [-1]
    assert hot_keys(skewed, "value") == [None]
    assert hot_keys(skewed, "payload") == []
    assert hot_keys(skewed.limit(0), "key") == []


@pytest.mark.parametrize("hot", [-1, None])
def test_fill_within_group_distributes_hot_key_across_partitions(skewed, hot):
    df = skewed.withColumn(
        "key", F.when(F.col("key") > 0, F.col("key") % 1000).otherwise(hot)
    )
    filled_df = fill_within_group(df, "key", ["value"])

    input_rows, min_by_key = collect_rows(df), {}
    for key, value, _ in sorted(row for row in input_rows if None not in row):
        min_by_key.setdefault(key, value)
    expected = [
        (key, min_by_key.get(key) if n is None else n, payload)
        for key, n, payload in input_rows
    ]
    output_rows = collect_rows(filled_df.withColumn("task", F.spark_partition_id()))
    assert_same_rows((row[:3] for row in output_rows), expected)
    assert max(Counter(row[3] for row in output_rows).values()) < len(input_rows) / 8


@pytest.mark.parametrize(
    ("mode_bytes", "join"),
    [(10, "BroadcastHashJoin"), (MAX_BROADCAST_BYTES + 1, "skew=true")],
)
def test_group_modes_are_broadcast_only_within_size_limit(
    skewed, plan, mode_bytes, join
):
    filled_df = fill_with_group_mode(skewed, "value", "key", mode_bytes)
    assert sum(row.value is not None for row in filled_df.collect()) == 40_000
    assert join in plan(filled_df)


@pytest.mark.parametrize(
    ("groups", "longest", "fits"),
    [(0, 5, True), (200, 5_000, True), (200, 500_000, False), (500_000, 5, False)],
)
def test_high_cardinality_or_long_value_exceeds_broadcast_limit(
    spark, groups, longest, fits
):
    value = F.repeat(F.lit("x"), F.when(F.col("id") == 0, longest)).alias("value")
    df = spark.range(groups).select(F.col("id").cast("string").alias("key"), value)
    assert (estimate_mode_bytes(df, "value", "key") <= MAX_BROADCAST_BYTES) == fits


def test_salted_lookup_distributes_many_to_many_key_across_partitions(spark):
    row_id = F.col("id")
    key = F.when(row_id > 0, F.greatest(row_id, F.lit(900)))
    df = spark.range(0, 20_000, 1, 8).select(key.alias("key"), "id")
    lookup_df = df.where(row_id % 9 == 0).withColumnRenamed("id", "other_id")
    assert hot_keys(df, "key") == []
    assert hot_keys(df, "key", multiplied=True) == [900]

    output_rows = collect_rows(
        salted_lookup(df, lookup_df, "key", [900]).select("*", F.spark_partition_id())
    )
    assert_same_rows(
        (row[:3] for row in output_rows),
        collect_rows(df.join(lookup_df, "key", "left")),
    )
    assert max(Counter(row[3] for row in output_rows).values()) < len(output_rows) / 4


def test_salted_lookup_uses_skew_join_for_unsalted_hot_key(skewed, plan):
    min_df = skewed.groupBy("key").agg(F.min("value").alias("lowest"))
    result_df = salted_lookup(skewed, min_df, "key", [7])
    assert len(result_df.collect()) == 60_000
    assert "skew=true" in plan(result_df)


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def test_product_pairs_of_large_basket_are_distributed_across_partitions(spark):
    holdings_df = spark.range(6000).selectExpr(
        "if(id < 2000, 0, id) customer_id", "id product_id"
    )
    row_counts = count_rows_per_partition(build_product_pairs(holdings_df))
    assert sum(row_counts) == 2000 * 1999 and max(row_counts) < sum(row_counts) / 4


def test_join_prior_clicks_distributes_hot_key_across_partitions(spark, skewed):
    df = spark.range(9000).selectExpr(
        "if(id < 3000, 0, id) customer_id", "date_add('2023-01-01', int(id % 750)) day"
    )
    holdings_df, clicks_df = (
        df.toDF("customer_id", date_col)
        for date_col in ("acquisition_date", "click_date")
    )
    row_counts = count_rows_per_partition(join_prior_clicks(holdings_df, clicks_df, 30))
    assert sum(row_counts) == 6000 + 4 * 4 * sum(
        750 - lag_days for lag_days in range(31)
    )
    assert max(row_counts) < sum(row_counts) / 3


@pytest.mark.parametrize("name", ["silver_build", "fill_missing_attributes"])
def test_each_raw_feed_is_parsed_once(
    spark, sample_dir, set_conf, plan, monkeypatch, name
):
    set_conf({"spark.sql.maxMetadataStringLength": 1000})
    dfs, writer = [], storage.replacing_writer
    monkeypatch.setattr(
        storage, "replacing_writer", lambda df: dfs.append(df) or writer(df)
    )
    dfs.append(find_jobs()[name](spark, sample_dir))
    scan_with_columns = rf"FileScan parquet \[\w.*{re.escape(sample_dir)}/(\w+)"
    assert set(
        Counter(re.findall(scan_with_columns, "".join(map(plan, dfs)))).values()
    ) == {1}


def test_impute_key_uses_skew_join(skewed, plan):
    result_df = impute_key(skewed, "value", ["key"])
    assert len(result_df.collect()) == 60_000
    assert "skew=true" in plan(result_df)


def test_consecutive_lookups_on_same_key_each_use_skew_join(skewed, plan):
    min_df, max_df = (
        skewed.groupBy("key").agg(agg_func("value")) for agg_func in (F.min, F.max)
    )
    result_df = skew_aware_join(
        skew_aware_join(skewed, min_df, ["key"]), max_df, ["key"]
    )
    assert len(result_df.collect()) == 60_000
    assert plan(result_df).count("skew=true") == 2


def test_partial_deduplication_runs_before_shuffle(skewed, plan):
    physical_plan = plan(deduplicate(skewed, ["key"], [F.desc("payload")]))
    assert re.search("Exchange .*\n.*WindowGroupLimit .*Partial", physical_plan)


@pytest.fixture
def all_tables_are_large(monkeypatch):
    """Remove the minimum row count for bucketing so that small tables are bucketed too."""
    monkeypatch.setattr(buckets, "_LEAST_ROWS", 0)


def test_bucket_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(buckets, "_ROWS_PER_BUCKET", 2_000)
    sizes = [0, 1_000, 600_000, 1_000_000, 2_000_000]
    assert [buckets.bucket_count(spark.range(n)) for n in sizes] == [
        None,
        None,
        300,
        500,
        None,
    ]


def test_large_feed_is_deduplicated_without_shuffle(
    spark, hostile_dir, plan, all_tables_are_large
):
    physical_plan = plan(SilverTables(spark, hostile_dir).responses)
    assert "Window" in physical_plan and "Exchange" not in physical_plan
    assert not spark.catalog.listTables(pattern="bankmart_*")


@pytest.mark.parametrize("hot", [-1, None])
def test_hot_key_is_excluded_from_buckets(spark, skewed, all_tables_are_large, hot):
    df = skewed.withColumn(
        "key", F.when(F.col("key") > 0, F.col("key") % 1000).otherwise(hot)
    )
    keys = ["key", "value"]
    order_by = [F.desc("payload")]
    deduped_df = deduplicate_table(df, keys, order_by)
    assert_same_rows(deduped_df, collect_rows(deduplicate(df, keys, order_by)))
    assert spark.read.parquet(*deduped_df.inputFiles()).count() == 30_000


def test_large_snapshots_are_compared_without_shuffling_rows(
    spark, plan, all_tables_are_large
):
    common_rows = [(str(n), n) for n in range(100)]
    old_rows = [
        *common_rows,
        ("a", 1),
        ("a", 1),
        ("a", 1),
        (None, None),
        ("", 2),
        ("b", None),
    ]
    new_rows = [
        ("a", 1),
        (None, None),
        (None, None),
        (None, 2),
        ("B", None),
        *common_rows,
    ]
    old_df, new_df = (
        make_df(spark, "text string, n int", rows) for rows in (old_rows, new_rows)
    )
    changes_df = TableSnapshot(old_df).changes_to(new_df)
    assert changes_df.collect() == [(106, 105, 3, 4)]
    assert "Exchange hashpartitioning" not in plan(changes_df)


def test_bucketed_refresh_matches_reference_sql(
    spark, hostile_dir, all_tables_are_large
):
    assert_matches_sql(
        warehouse_refresh(spark, hostile_dir), hostile_dir, "warehouse_refresh"
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


@pytest.fixture
def tables_given_to(monkeypatch):
    """Return a helper that spies on a module's function and records each call's first argument."""

    def spy_on(module, func_name):
        captured_dfs = []
        original_func = getattr(module, func_name)

        def wrapper(df, *args, **kwargs):
            captured_dfs.append(df)
            return original_func(df, *args, **kwargs)

        monkeypatch.setattr(module, func_name, wrapper)
        return captured_dfs

    return spy_on


def test_refresh_counts_and_buckets_each_raw_row_once(
    spark, hostile_dir, tmp_path, all_tables_are_large, tables_given_to
):
    counted_dfs, sampled_dfs, bucketed_dfs = (
        tables_given_to(ranking, name)
        for name in ("bucket_count", "hot_keys", "in_buckets")
    )
    settings = Settings(warehouse=str(tmp_path))
    changes_df = warehouse_refresh(spark, hostile_dir, settings)
    assert_matches_sql(changes_df, hostile_dir, "warehouse_refresh")

    compared_dfs = tables_given_to(refresh, "count_changes")
    rerun_df = warehouse_refresh(
        spark, write_update_feeds(hostile_dir, tmp_path / "bronze"), settings
    )
    assert_same_rows(
        rerun_df, [(*row[:2], row[3], row[3], 0, 0) for row in collect_rows(changes_df)]
    )
    assert not compared_dfs

    bronze_dfs = [feed.read(spark, f"{tmp_path}/bronze") for feed in BASE_FEEDS]
    assert len(counted_dfs) == len(sampled_dfs) == len(bronze_dfs)
    assert sum(df.count() for df in bucketed_dfs) == sum(
        df.count() for df in bronze_dfs
    )


def write_update_feeds(data_dir, target_dir):
    for feed in (HOLDING_UPDATES, CONTACT_UPDATES):
        shutil.copy(feed.path(data_dir), target_dir)
    return str(target_dir)


@pytest.mark.parametrize("hot", [[], [-1], [None]])
def test_shared_bucket_layout_handles_append_and_overwrite(
    spark, skewed, tmp_path, plan, all_tables_are_large, hot
):
    key = F.when(F.col("key") > 0, F.col("key") % 1000)
    df = skewed.withColumn(
        "key", key.otherwise(hot[0] if hot else F.hash("payload") % 1000)
    )
    keys = ["key", "value"]
    order_by = [F.desc("payload")]
    path = f"{tmp_path}/50%25 a+b"
    layout = BucketLayout(df, "key")
    in_subset = F.col("payload") < "c"
    assert layout.hot == hot
    for mode, predicate in (
        ("append", in_subset),
        ("append", F.lit(True)),
        ("overwrite", in_subset),
    ):
        df.where(predicate).write.mode(mode).parquet(path)
        stored_df = spark.read.parquet(path)
        deduped_df = deduplicate_table(stored_df, keys, order_by, layout)
        assert_same_rows(
            deduped_df, collect_rows(deduplicate(stored_df, keys, order_by))
        )
        assert plan(deduped_df).count("Exchange") == len(hot)


def test_raw_rows_are_shuffled_by_campaign_or_product_first(spark, hostile_dir, plan):
    physical_plan = plan(clicker_summary(spark, hostile_dir))
    leading_keys = re.findall(
        r"Exchange .*\n.*WindowGroupLimit \[(\w+).*Partial", physical_plan
    )
    assert sorted(leading_keys) == ["_campaign_id", "_campaign_id", "product_key"]


def test_pre_aggregation_preserves_edge_case_contacts(spark, tmp_path, empty_dir):
    contacts = [
        *(
            contact(customer_id, "A", click_status="yes")
            for customer_id in (1, 1, 9, None)
        ),
        *(
            contact(customer_id, campaign)
            for customer_id in (2, 3)
            for campaign in ("A", "B", None)
        ),
    ]
    holdings = [holding(1, "P001", income="10"), holding(2, "P001", income="99")] * 2
    data_dir = write_feeds(
        tmp_path, campaign_interactions=contacts, customer_products=holdings
    )
    expected = [
        ("A", None, 4, 2, 50, None, None, 10.0),
        ("B", None, 2, 0, 0, None, None, None),
    ]
    assert_same_rows(clicker_summary(spark, data_dir), expected)
    assert clicker_summary(spark, empty_dir).isEmpty()


def test_cleaning_contacts_scans_source_once(spark, sample_dir, plan):
    contacts_df = CleanTables(spark, sample_dir).contacts
    contacts_df.collect()
    assert plan(contacts_df).count("FileScan") == 1


@pytest.mark.parametrize("planned_broadcast", ["10m", "-1"])
def test_channel_mode_imputation_deduplicates_holdings_once(
    spark, sample_dir, set_conf, plan, planned_broadcast
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": planned_broadcast,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
        }
    )
    holdings_df = CleanTables(spark, sample_dir).holdings
    holdings_df.collect()
    assert len(re.findall("WindowGroupLimit .*Partial", plan(holdings_df))) == 1


def test_unused_imputations_are_pruned(spark, sample_dir, plan):
    clean_tables = CleanTables(spark, sample_dir)
    assert "Join" not in plan(clean_tables.contacts.drop("promotion_type"))
    assert "Subquery" not in plan(clean_tables.holdings.drop("preferred_channel"))
    assert "_mode" in plan(clean_tables.holdings)
    assert "_mode" not in plan(clean_tables.holdings.drop("preferred_channel"))


def test_reports_prune_unused_columns(spark, sample_dir, plan):
    physical_plan = plan(find_jobs()["ordered_upgrades"](spark, sample_dir))
    assert (
        "struct<product_id:string,acquisition_date:string,customer_id:string>"
        in physical_plan
    )
    assert physical_plan.count("Exchange") == 1


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cross_join_forced_broadcast_or_python_udf(
    spark, hostile_dir, set_conf, plan, name
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    physical_plan = plan(find_jobs()[name](spark, hostile_dir))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Pandas", physical_plan)
