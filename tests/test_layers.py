"""Test differences between the legacy and corrected rules against hand-computed results.

All customers and invalid values are synthetic test data.
"""

from datetime import date
from decimal import Decimal

import pytest

from bankmart import Settings
from bankmart.plans.clean import CleanTables, holdings_rejects
from bankmart.plans.dashboard import Dashboard
from bankmart.plans.gold import StarSchema
from bankmart.reports.clicks import clicker_summary
from tests.builders import contact, customer, holding, write_feeds

ANA = {"customer_name": "Ana", "dob": "1/2/1990"}
BO = {"customer_name": "Bo", "dob": "3/4/1991"}
HOLDINGS = [
    holding(1, "P001", acquisition_date="9/1/2024", total_account_balance="1,012.50"),
    holding(1, "P001", acquisition_date="10/6/2024", total_account_balance="7.50"),
    holding(2, "P001", **ANA),
    holding(3, "P001", **BO),
    holding(None, "P002", **ANA),
    holding(None, "P002", **BO),
    holding(
        4,
        "P001",
        acquisition_date="7/4/2024 9:05",
        gender="Other",
        preferred_channel="App",
    ),
    *(holding(5, code) for code in ("ERROR", "42", "???")),
    holding(6, "P001"),
    holding(6, "P002", total_account_balance="-9999", city="Port Elm"),
    holding(6, "P004", total_account_balance="999999999"),
    holding(7, "P003", city="Ash", dob="29/2/2000", join_date="1/1/2020", income="10"),
    holding(7, "P004", city="Elm", dob="29/2/2000", join_date="1/1/2020", income="15"),
]
CAMPAIGNS = [
    {"campaign_id": "CC2025", "launch_date": "2024-06-01", "channel": "post,web"},
    {"campaign_id": "SAV2025", "launch_date": "unknown"},
]
CONTACTS = [
    *(contact(n, "CC2025", click_status="YES" if n < 23 else None) for n in range(80)),
    *(contact(n, "SAV2025", click_status="NO") for n in range(5)),
]


@pytest.fixture(scope="module")
def cells(spark, tmp_path_factory):
    """Return a function that selects columns from a built table using equality filters."""
    data_dir = write_feeds(
        tmp_path_factory.mktemp("feeds"),
        customer_products=HOLDINGS,
        campaigns=CAMPAIGNS,
        campaign_interactions=CONTACTS,
    )
    job_args = (
        spark,
        data_dir,
        Settings(warehouse=str(tmp_path_factory.mktemp("warehouse"))),
    )
    star_schema = StarSchema(*job_args)
    layers = {
        "silver": star_schema.silver.rebuild_all(),
        "gold": star_schema.rebuild_all(),
        "tile": Dashboard(*job_args).publish(),
        "clean": CleanTables(*job_args).rebuild_all(),
        "report": {
            "clickers": clicker_summary(*job_args),
            "rejects": holdings_rejects(*job_args),
        },
    }

    def query_table(table, *columns, **filters):
        layer, name = table.split(".")
        matches = (
            (
                row[columns[0]]
                if len(columns) == 1
                else tuple(row[column] for column in columns)
            )
            for row in layers[layer][name].collect()
            if all(row[column] == value for column, value in filters.items())
        )
        return sorted(matches, key=str)

    return query_table


def test_silver_compares_dates_as_strings_and_rounds_amounts(cells):
    columns = ("acquisition_date", "total_account_balance")
    filters = {"customer_id": customer(1)}
    assert cells("silver.customer_products", *columns, **filters) == [
        (date(2024, 1, 9), 1013)
    ]
    assert cells("clean.holdings", *columns, **filters) == [
        (date(2024, 6, 10), Decimal("7.50"))
    ]


def test_silver_merges_distinct_customers_with_null_ids(cells):
    assert cells("silver.customer_products", "customer_id", product_id="P002") == [
        customer(2)
    ]
    assert cells("clean.holdings", "customer_id", product_id="P002") == [
        customer(2),
        customer(3),
    ]
    assert cells("tile.upgraded_customers", "customer_id") == [customer(2)]


def test_silver_parses_timestamps_month_first_and_nullifies_other_gender(cells):
    columns = ("acquisition_date", "gender")
    filters = {"customer_id": customer(4)}
    assert cells("silver.customer_products", *columns, **filters) == [
        (date(2024, 7, 4), None)
    ]
    assert cells("clean.holdings", *columns, **filters) == [(date(2024, 4, 7), "other")]


def test_silver_retains_some_invalid_product_ids(cells):
    assert cells("silver.customer_products", "product_id", customer_id=customer(5)) == [
        "???"
    ]
    assert cells("clean.holdings", "product_id", customer_id=customer(5)) == []


def test_profiles_are_imputed_before_placeholder_rows_are_dropped(cells):
    columns = ("product_id", "city", "preferred_channel")
    filters = {"customer_id": customer(6)}
    expected = [("P001", "port elm", "app"), ("P004", "port elm", "app")]
    assert cells("silver.customer_products", *columns, **filters) == expected
    assert cells("clean.holdings", *columns, **filters) == expected[:1]


def test_rejects_account_for_every_dropped_holding(cells):
    reasons = cells("report.rejects", "reason")
    assert reasons == [*["bad_product"] * 3, *["placeholder_amount"] * 2, "superseded"]
    assert len(reasons) + len(cells("clean.holdings", "product_id")) == len(HOLDINGS)


def test_patches_overwrite_in_silver_but_only_fill_nulls_in_clean(cells):
    christmas = date(2024, 12, 25)
    assert cells("silver.campaigns", "launch_date") == [christmas, date(2025, 1, 5)]
    assert cells("clean.campaigns", "launch_date") == [date(2024, 6, 1), christmas]
    gold_rows = cells(
        "gold.dim_campaign", "launch_date_key", "channel", campaign_id="CC2025"
    )
    assert gold_rows == [(20250105, "Post,Web")]


def test_gold_calendar_preserves_legacy_weekend_flag_and_swapped_names(cells):
    columns = ("is_weekend", "month_name", "day_name")
    monday = {"date_key": "20250106"}
    assert cells("gold.dim_calendar", *columns, **monday) == [
        (True, "Monday", "January")
    ]
    assert cells("clean.calendar", *columns, **monday) == [(False, "January", "Monday")]


def test_conflicting_profiles_fan_out_gold_rows(cells):
    filters = {"customer_id": customer(7)}
    income = Decimal("12.50")
    assert cells("gold.dim_customer", "city", "income", **filters) == [
        ("Ash", income),
        ("Elm", income),
    ]
    assert cells("tile.card_acquisitions", "city") == ["Ash", "Elm"]
    assert cells("tile.card_acquisition_count", "acquisitions") == [0, 2]
    assert cells("clean.customers", "city", "income", **filters) == [("ash", income)]


def test_tiles_show_age_where_the_clean_layer_has_tenure(cells):
    assert (
        cells("tile.card_holder_profile", "age", "customer_duration") == [(24, 24)] * 2
    )
    assert cells("clean.customers", "age", "tenure", customer_id=customer(7)) == [
        (24, 5)
    ]


def test_tile_click_through_ratio_is_null_for_campaign_without_clicks(cells):
    assert cells("tile.click_through_ratio", "click_through_ratio") == [
        Decimal("28.8"),
        None,
    ]
    assert cells("report.clickers", "click_through_ratio") == [0, Decimal("28.8")]
