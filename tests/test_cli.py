"""End-to-end CLI tests, from CSV input to results. All customer data is synthetic."""

import json
from collections import Counter
from datetime import date

import pytest

from bankmart.cli import main
from bankmart.sources.feeds import CONTACT_UPDATES
from tests.builders import contact, make_update, write_feeds, write_parquet_file
from tests.compare import assert_same_rows, collect_rows

UPLOADS = {
    "customer_products": [
        'P003,x,y,5/1/2025,C001,Ana,"1,000.00",0,App,30/6/1990,Ash,Female,"50,000",1/1/2020,Single',
        'P002,x,y,6/1/2025,NaN,ANA,"2,500.00",0,???,30/6/1990,NULL,Female,,1/1/2020,Single',
    ],
    "campaigns": ['CC2025,Card Offer,1/1/2025,"9,000.00","App, SMS",Active'],
    "campaign_interactions": [
        "C001,CC2025,App,2/1/2025,YES,3/1/2025",
        "C002,CC2025,,2/1/2025,NO,",
    ],
}


def test_build_recovers_from_partial_write_and_feeds_downstream_jobs(
    spark, tmp_path, capsys
):
    for feed, lines in UPLOADS.items():
        (tmp_path / "in" / feed).mkdir(parents=True)
        (tmp_path / "in" / feed / "upload.csv").write_text(
            "\r\n".join(["header", *lines])
        )
    warehouse = tmp_path / "warehouse"
    common_args = [
        f"--warehouse={warehouse}",
        "--today=2030-06-30",
        "--customer-id-pattern=C[0-9]{3}",
    ]

    main(["build", f"--landing={tmp_path / 'in'}", *common_args])
    first_report = capsys.readouterr().out
    # Simulate an interrupted write: a truncated part file and no _SUCCESS marker.
    partial_table = warehouse / "silver" / "customer_products.parquet"
    (partial_table / "_SUCCESS").unlink()
    (partial_table / "part-torn.parquet").write_bytes(b"PAR1")
    main(["build", f"--landing={tmp_path / 'in'}", *common_args])
    assert capsys.readouterr().out == first_report
    assert "skipped_lines" in first_report
    tables_per_layer = Counter(
        marker.parts[-3] for marker in warehouse.glob("*/*.parquet/_SUCCESS")
    )
    assert tables_per_layer == {
        "bronze": 3,
        "silver": 3,
        "gold": 6,
        "quarantine": 1,
        "reports": 1,
    }

    main(["run", "clicker_profile", f"--output={tmp_path / 'out'}", *common_args])
    result = spark.read.parquet(str(tmp_path / "out"))
    assert collect_rows(result) == [
        ("Card Offer", "C001", 40, "Female", 50_000, 40, "Single")
    ]
    customers = spark.read.parquet(str(warehouse / "gold" / "dim_customer.parquet"))
    assert_same_rows(customers.select("customer_id", "total_assets"), [("C001", 3500)])

    query = """
        SELECT c.CITY, year(:today) - d.date_year AS years_held
        FROM GOLD.FACT_PRODUCT_ACQUISITION f
        JOIN gold.dim_customer c USING (customer_id)
        JOIN gold.dim_calendar d ON f.acquisition_date_key = d.date_key
    """
    main(["sql", query, f"--output={tmp_path / 'answer'}", *common_args])
    assert (
        collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [("Ash", 5)] * 2
    )


def test_stream_updates_live_table(spark, tmp_path, capsys):
    record = make_update(1, 0, contact(7, "spring"))
    write_parquet_file(
        tmp_path / "inbox" / CONTACT_UPDATES.name / "a.parquet",
        CONTACT_UPDATES,
        [record],
    )
    main(
        [
            "stream",
            "latest_contacts",
            f"--inbox={tmp_path / 'inbox'}",
            f"--warehouse={tmp_path}",
        ]
    )
    assert "C000000007|     SPRING" in capsys.readouterr().out
    main(
        [
            "sql",
            "SELECT campaign_id FROM live.latest_contacts",
            f"--warehouse={tmp_path}",
        ]
    )
    assert "SPRING" in capsys.readouterr().out


def test_stream_applies_state_partitions_and_refreshes_campaign_names(
    spark, tmp_path, capsys
):
    record = make_update(1, 0, contact(7, "A"))
    write_parquet_file(
        tmp_path / "inbox" / CONTACT_UPDATES.name / "a.parquet",
        CONTACT_UPDATES,
        [record],
    )
    (tmp_path / "settings.json").write_text(json.dumps({"state_partitions": 3}))
    options = [f"--inbox={tmp_path}/inbox", f"--settings={tmp_path}/settings.json"]
    for name in ("Winter", "Autumn"):
        campaigns = [{"campaign_id": "A", "campaign_name": name}]
        data_dir = write_feeds(tmp_path / "data", campaigns=campaigns)
        main(
            [
                "stream",
                "click_through",
                f"--warehouse={tmp_path}",
                f"--data={data_dir}",
                *options,
            ]
        )
        assert name in capsys.readouterr().out
    assert len(list(tmp_path.glob("live/click_through/checkpoint/state/0/[0-9]*"))) == 3


def test_missing_landing_dir_leaves_warehouse_unchanged(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no landing folder"):
        main(["build", f"--landing={tmp_path / 'typo'}", f"--warehouse={tmp_path}"])
    assert not list(tmp_path.iterdir())


def test_applies_campaign_patches_from_settings_file(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path, campaigns=[{"campaign_id": "A"}, {"campaign_id": "CC2025"}]
    )
    settings_path = tmp_path / "settings.json"
    output_dir = str(tmp_path / "out")
    patches = {"A": {"launch_date": "2025-01-06", "budget": "70"}}
    settings_path.write_text(json.dumps({"campaign_patches": patches}))
    options = [
        f"--data={data_dir}",
        f"--settings={settings_path}",
        f"--output={output_dir}",
    ]
    main(["run", "silver_campaigns", *options])
    patched_df = spark.read.parquet(output_dir).select(
        "campaign_id", "launch_date", "budget"
    )
    assert_same_rows(patched_df, [("A", date(2025, 1, 6), 70), ("CC2025", None, None)])


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert "Rebuild the calendar dimension." in capsys.readouterr().out


def test_run_requires_data_location():
    with pytest.raises(SystemExit, match="--data"):
        main(["run", "dim_product"])
