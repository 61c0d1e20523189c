"""Reruns after input changes or crashes leave no stale, lost or duplicate rows (synthetic data)."""

from datetime import date
from fnmatch import fnmatch

import pytest

from bankmart import Settings
from bankmart.cli import main
from bankmart.plans.dashboard import dashboard_refresh
from bankmart.plans.gold import StarSchema, gold_build
from bankmart.plans.loading import BronzeLoader
from bankmart.plans.refresh import append_updates
from bankmart.plans.updates import merge_holding_updates
from bankmart.sources import append_log
from bankmart.sources.feeds import CONTACTS, HOLDING_UPDATES, HOLDINGS
from bankmart.sources.landing import LandingFolder
from bankmart.sources.storage import Scratch, exists, get_fingerprint
from bankmart.sources.views import register_views
from bankmart.sources.warehouse import Layer
from tests.builders import customer, make_update, make_feed_df, holding, write_feeds
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_):
    raise SimulatedCrash


def inject_crash_at(path_pattern, func):
    return lambda *args: stop() if fnmatch(args[-1], path_pattern) else func(*args)


def write_landing_file(landing_dir, file_name, *lines, feed=CONTACTS.name):
    (landing_dir / feed).mkdir(parents=True, exist_ok=True)
    (landing_dir / feed / file_name).write_text("\n".join(["header", *lines]) + "\n")


def test_stale_facts_are_not_served_after_interrupted_build(
    spark, tmp_path, monkeypatch
):
    rows = [holding(n, "P003", dob="1/1/2020") for n in range(3)]
    settings = Settings(warehouse=str(tmp_path / "warehouse"))
    job_args = (
        spark,
        write_feeds(tmp_path / "data", customer_products=rows[:1]),
        settings,
    )
    gold_build(*job_args)
    later_schema = StarSchema(
        *job_args[:2], Settings(date(2025, 3, 1), settings.warehouse)
    )
    assert later_schema.is_current("dim_customer") and not later_schema.is_current(
        "dim_calendar"
    )

    write_feeds(tmp_path / "data", customer_products=rows)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("bankmart.plans.gold.attach_date_keys", stop)
        gold_build(*job_args)
    with pytest.warns(UserWarning, match="stale"):
        register_views(spark, settings.warehouse)
        assert StarSchema(*job_args)["fact_product_acquisition"].count() == 3
    assert spark.table("gold.dim_customer").count() == 3
    assert not spark.catalog.tableExists("gold.fact_product_acquisition")
    assert_matches_sql(dashboard_refresh(*job_args), job_args[1], "dashboard_refresh")
    assert StarSchema(*job_args).is_current("fact_product_acquisition")


def test_corrected_extract_replaces_holdings_in_sql_view(spark, tmp_path):
    settings = Settings(warehouse=str(tmp_path / "warehouse"))
    updates = [make_update(1, 0, holding(3, "P001", total_account_balance="7"))]
    original = [holding(1, "P001", total_account_balance="10"), holding(2, "P001")]
    corrected = [holding(1, "P001", total_account_balance="99"), holding(3, "P001")]
    for extract in (original, corrected):
        data_dir = write_feeds(
            tmp_path / "data", customer_products=extract, holding_updates=updates
        )
        result_df = merge_holding_updates(spark, data_dir, settings)
    expected = [(customer(1), 99), (customer(3), 7)]
    assert_same_rows(result_df.select("customer_id", "total_account_balance"), expected)
    query = "SELECT customer_id, total_account_balance FROM current.holdings"
    main(
        ["sql", query, f"--warehouse={settings.warehouse}", f"--output={tmp_path}/out"]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_append_updates_is_idempotent(spark, tmp_path):
    bronze = Layer(spark, str(tmp_path), "bronze")
    bronze.replace(HOLDINGS.name, make_feed_df(spark, HOLDINGS, [holding(1, "P001")]))
    records = [make_update(n, 0, holding(1, "P001")) for n in (1, 1, 2)]
    fingerprints = []
    for _ in range(2):
        append_updates(bronze, HOLDINGS, make_feed_df(spark, HOLDING_UPDATES, records))
        fingerprints.append(get_fingerprint(spark, bronze.path(HOLDINGS.name)))
    assert (
        bronze.read(HOLDINGS.name).count() == 3 and fingerprints[0] == fingerprints[1]
    )


def test_quarantine_keeps_line_numbers_and_new_files_load_exactly_once(
    spark, tmp_path, set_conf, monkeypatch
):
    set_conf({"spark.sql.files.maxPartitionBytes": 4096})
    landing_dir = tmp_path / "in"
    warehouse = str(tmp_path / "warehouse")
    valid_lines = ["1,2,3,4,5,6"] * 500
    write_landing_file(
        landing_dir,
        "a.csv",
        *valid_lines,
        '"cut off',
        *valid_lines,
        "short",
        "1,2,3,4,5,6,7",
    )
    loader = BronzeLoader(LandingFolder(spark, str(landing_dir)), warehouse)
    expected = (CONTACTS.name, "a.csv", "partial", 1003, 1002, 1, 1, 1, 502)
    assert collect_rows(loader.load_all()) == [expected]
    quarantine_df = (
        Layer(spark, warehouse, "quarantine")
        .read("load_lines")
        .select("line_no", "problem")
    )
    assert_same_rows(
        quarantine_df, [(502, "bad_quote"), (1003, "short"), (1004, "long")]
    )

    write_landing_file(landing_dir, "b [1].csv", "new")
    write_landing_file(landing_dir, "c.csv", "x", feed="other")
    for layer in ("quarantine", "bronze"):
        for step, pattern in {"write_table": "*/entries", "move": "*"}.items():
            failing_step = inject_crash_at(
                f"{warehouse}/{layer}/{pattern}", getattr(append_log, step)
            )
            with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
                patch.setattr(append_log, step, failing_step)
                loader.load_waiting()
    write_landing_file(landing_dir, "d.csv", "new")
    command = ["landing", f"--landing={landing_dir}", f"--warehouse={warehouse}"]
    main([*command, f"--output={tmp_path}/listed"])
    states = dict(
        collect_rows(spark.read.parquet(f"{tmp_path}/listed"), "file_name", "state")
    )
    assert [states[name] for name in sorted(states)] == [
        "loaded",
        "loaded",
        "ignored",
        "waiting",
    ]
    main([*command, "--load"])
    assert CONTACTS.read(spark, f"{warehouse}/bronze").count() == 1004
    quarantine_df = (
        Layer(spark, warehouse, "quarantine")
        .read("load_lines")
        .groupBy("file_name")
        .count()
    )
    assert_same_rows(quarantine_df, [("a.csv", 3), ("b [1].csv", 1), ("d.csv", 1)])


def test_retried_initial_load_quarantines_each_malformed_line_once(
    spark, tmp_path, monkeypatch
):
    # Synthetic input with deliberately malformed lines.
    write_landing_file(tmp_path / "in", "a.csv", "1,2,3,4,5,6", '"open,2', "1,2")
    loader = BronzeLoader(
        LandingFolder(spark, f"{tmp_path}/in"), f"{tmp_path}/warehouse"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BronzeLoader, "_rows", stop)
        loader.load_waiting()
    write_landing_file(tmp_path / "in", "b.csv", "1,2,3,4,5,6,7")
    loader.load_waiting()

    quarantine_df = spark.read.parquet(
        f"{tmp_path}/warehouse/quarantine/load_lines.parquet"
    )
    expected = [("a.csv", 3, "bad_quote"), ("a.csv", 4, "short"), ("b.csv", 2, "long")]
    assert (
        sorted(collect_rows(quarantine_df, "file_name", "line_no", "problem"))
        == expected
    )
    assert CONTACTS.read(spark, f"{tmp_path}/warehouse/bronze").count() == 3


def test_scratch_tables_are_deleted_unless_kept(spark):
    with Scratch(spark) as scratch:
        tables = [scratch.store(spark.range(3)) for _ in range(3)]
        files = [table.inputFiles()[0] for table in tables]
        scratch.release(tables[0])
        scratch.keep(tables[1])
        assert [exists(spark, file) for file in files] == [False, True, True]
    assert [exists(spark, file) for file in files] == [False, True, False]
