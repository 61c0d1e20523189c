"""Test the reports against hand-computed results for five synthetic customers.

The data includes dates on both sides of each window boundary, ties, nulls and duplicate rows.
"""

from datetime import date
from decimal import Decimal

import pytest

from bankmart import Settings
from bankmart.jobs import find_jobs
from tests.builders import contact, customer, make_update, holding, upload, write_feeds
from tests.compare import assert_same_rows

JOBS = find_jobs()
C1, C2, C3, C4, C5 = map(customer, range(1, 6))
day = date.fromisoformat


def make_profile(name, dob, city, channel, income, **extra_fields):
    fields = {
        "customer_name": name,
        "dob": dob,
        "city": city,
        "preferred_channel": channel,
    }
    return {**fields, "income": income, **extra_fields}


def make_message(
    customer_number,
    campaign_id,
    promotion_type,
    sent_date=None,
    click_status=None,
    click_date=None,
):
    fields = {
        "promotion_type": promotion_type,
        "sent_date": sent_date,
        "click_status": click_status,
    }
    return contact(customer_number, campaign_id, click_date=click_date, **fields)


SINGLE_WOMAN = {"gender": "Female", "marital_status": "Single"}
ANA = make_profile(
    "Ana", "28/2/1995", "Ash", "App", "100", join_date="1/3/2020", **SINGLE_WOMAN
)
BO = make_profile(
    "Bo", "1/3/1995", "Ash", "SMS", "300", join_date="28/2/2020", **SINGLE_WOMAN
)
CY = make_profile("Cy", None, "Elm", "App", "50", gender="Male")
ANA_ALTERNATE_PROFILE = make_profile("Ana", "28/2/1995", "Elm", "SMS", "70")
FEEDS = {
    "customer_products": [
        holding(
            1, "P002", acquisition_date="31/12/2024", total_account_balance="10", **ANA
        ),
        holding(
            1, "P001", acquisition_date="1/1/2025", total_account_balance="20.50", **ANA
        ),
        holding(1, "P003", acquisition_date="31/1/2025", total_liabilities="5", **ANA),
        holding(2, "P002", acquisition_date="1/12/2024", **BO),
        holding(2, "P001", acquisition_date="1/12/2024 9:00", **BO),
        holding(2, "P003", acquisition_date="28/2/2025", **BO),
        holding(3, "P002", acquisition_date="15/12/2024", **CY),
        holding(3, "P077", acquisition_date="1/3/2025", **CY | {"city": "Oak"}),
        holding(4, "P004", **make_profile("Di", None, "Elm", "???", "50")),
        holding(5, "P002", acquisition_date="2/2/2024", **ANA_ALTERNATE_PROFILE),
    ],
    "campaigns": [
        {
            "campaign_id": "A",
            "budget": "90",
            "channel": "App, SMS,app",
            "launch_date": "1/1/2025",
        },
        {"campaign_id": "CC2025", "channel": "Email"},
    ],
    "campaign_interactions": [
        *[make_message(1, "A", "App", "1/1/2025 9:30", "YES", "1/1/2025")] * 2,
        make_message(1, "CC2025", "SMS", "31/1/2025", "YES", "24/1/2025"),
        make_message(2, "A", "SMS", "31/12/2024", "YES", "28/1/2025"),
        make_message(2, "B", "App", "31/1/2025", "NO"),
        make_message(5, "CC2025", "Email"),
        make_message(9, "A", "App", "1/1/2025", "YES"),
        make_message(None, "A", "App", "1/1/2025", "NO"),
    ],
    "campaign_holdouts": [
        *[contact(3, "A", planned_date="15/11/2024")] * 2,
        contact(3, "A", planned_date="14/11/2024"),
        contact(3, "A", planned_date="1/3/2025"),
    ],
    "contact_updates": [
        *[make_update(1, 0, make_message(1, "A", "App", "27/2/2025"))] * 2,
        make_update(
            2, 5, make_message(None, "A", "Push", "27/2/2025", "YES", "28/2/2025")
        ),
        make_update(3, 24, make_message(1, "A", "App")),
    ],
    "holding_updates": [
        make_update(1, 24, holding(1, "P001", city="Oak")),
        make_update(2, 24, holding(1, "P001", city="Yew", marital_status="nan")),
    ],
    "landing_lines": [
        *upload("campaigns", "a.csv", "header", "x", "x", "y"),
        *upload("campaigns", "b.csv", "header", "x", "header", "z"),
    ],
}

# Time-decay attribution credit for a 30-day-old click when the other click is 7 days old.
OLDER_CLICK_CREDIT = 0.5 ** (30 / 7) / (0.5 ** (30 / 7) + 0.5)
EXPECTED_MEANS = (29.5, 4.5, 200.0)
THREE_PRODUCT_BASKET = "P001,P002,P003"

EXPECTED_RESULTS = {
    "multi_touch_attribution": [
        ("A", 2, 2.0, 1.0, 1.5, 1 + OLDER_CLICK_CREDIT),
        ("CC2025", 1, 0.0, 1.0, 0.5, 1 - OLDER_CLICK_CREDIT),
    ],
    "product_sequences": [
        *[
            ("P001", "P002", 1, 0.5, 0),
            ("P001", "P003", 1, 0.5, 30),
            ("P002", "P001", 1, 0.25, 1),
        ],
        *[("P002", "P003", 1, 0.25, 89), ("P002", "P077", 1, 0.25, 76)],
        *[
            ("P002", None, 1, 0.25, None),
            ("P003", None, 2, 1, None),
            ("P077", None, 1, 1, None),
        ],
    ],
    "send_time_response": [
        *[
            (2, None, 1, 1, 1.0),
            (3, 9, 1, 1, 1.0),
            (3, None, 2, 1, 0.5),
            (5, None, 2, 1, 0.5),
        ]
    ],
    "card_penetration": [
        *[("ash", "under 30", 1, 1, 0, 1.0), ("ash", "30 to 44", 1, 1, 0, 1.0)],
        *[("elm", "30 to 44", 1, 0, 0, 0.0), ("elm", "unknown", 2, 0, 2, 0.0)],
        *[
            ("ash", None, 2, 2, 0, 1.0),
            ("elm", None, 3, 0, 2, 0.0),
            (None, None, 5, 2, 2, 0.4),
        ],
        *[(None, "under 30", 1, 1, 0, 1.0), (None, "30 to 44", 2, 1, 0, 0.5)],
        (None, "unknown", 2, 0, 2, 0.0),
    ],
    "holdout_lift": [
        ("A", 3, 1, 2, 1, 1 / 3 - 1 / 2, (2 / 27 + 1 / 8) ** 0.5),
        ("B", 1, 1, 0, 0, None, None),
        ("CC2025", 1, 1, 0, 0, None, None),
    ],
    "split_customers": [(C1, 2, Decimal("30.50"), 5, False)],
    "reuploaded_lines": [("campaigns", "a.csv", 3, 0), ("campaigns", "b.csv", 3, 1)],
    "acquisition_trend": [
        *[(day("2024-12-01"), "ash", 3, 0), (day("2025-01-01"), "ash", 2, 1)],
        *[(day("2025-02-01"), "ash", 1, 1), (day("2024-02-01"), "elm", 1, 0)],
        *[
            (day("2024-12-01"), "elm", 1, 0),
            (day("2025-03-01"), "elm", 1, 0),
            (None, "elm", 1, 0),
        ],
    ],
    "acquisitions_year_to_date": [
        *[("P001", "term deposit", 1), ("P002", "savings account", 0)],
        *[
            ("P003", "term credit card", 2),
            ("P004", "term home loan", 0),
            ("P077", None, 0),
        ],
    ],
    "product_affinity": [
        *[("P001", "P002", 2, 1.0, 1.25), ("P002", "P001", 2, 0.5, 1.25)],
        *[("P003", "P002", 2, 1.0, 1.25), ("P002", "P003", 2, 0.5, 1.25)],
        *[("P001", "P003", 2, 1.0, 2.5), ("P003", "P001", 2, 1.0, 2.5)],
        *[("P077", "P002", 1, 1.0, 1.25), ("P002", "P077", 1, 0.25, 1.25)],
    ],
    "ordered_upgrades": [(C1, day("2024-12-31"), day("2025-01-01"), 1)],
    "upgrade_cohorts": [(day("2024-12-01"), 1, 3, 1, 1 / 3)],
    "campaign_funnel": [
        ("A", 90, 3, 3, 1, 30.0, 90.0),
        ("CC2025", None, 2, 1, 1, None, None),
    ],
    "contact_fatigue": [(0, 4, 3, 0.75), (1, 1, 1, 1.0)],
    "channel_performance": [
        *[
            ("app", 1, 45.0, 3, 2, 1),
            ("sms", 1, 45.0, 2, 2, 1),
            ("email", 1, 0.0, 1, 0, 0),
        ]
    ],
    "preferred_channel_lift": [
        *[("app", "app", 1, 1, 1.0, 1.0), ("app", "sms", 1, 1, 1.0, 1.0)],
        *[
            ("sms", "sms", 1, 1, 1.0, 3.0),
            ("sms", "app", 1, 0, 0, 0),
            ("sms", "email", 1, 0, 0, 0),
        ],
    ],
    "click_status_distribution": [
        ("yes", 4, 3, 4 / 6),
        ("no", 1, 1, 1 / 6),
        (None, 1, 1, 1 / 6),
    ],
    "clicker_gender_distribution": [
        *[
            ("A", "female", 2, 2 / 3),
            ("A", None, 1, 1 / 3),
            ("CC2025", "female", 1, 1.0),
        ]
    ],
    "card_holder_summary": [("female", "single", 2, *EXPECTED_MEANS)],
    "upgrader_summary": [
        ("city", "ash", None, None, 2, *EXPECTED_MEANS),
        ("marital_gender", None, "single", "female", 2, *EXPECTED_MEANS),
        ("total", None, None, None, 2, *EXPECTED_MEANS),
    ],
    "customer_overview": [
        (
            C1,
            25.5,
            THREE_PRODUCT_BASKET,
            day("2024-12-31"),
            day("2025-01-31"),
            True,
            2,
            2,
            day("2025-01-24"),
        ),
        (
            C2,
            0,
            THREE_PRODUCT_BASKET,
            day("2024-12-01"),
            day("2025-02-28"),
            True,
            2,
            1,
            day("2025-01-28"),
        ),
        (C3, 0, "P002,P077", day("2024-12-15"), day("2025-03-01"), False, 0, 0, None),
        (C4, 0, "P004", None, None, False, 0, 0, None),
        (C5, 0, "P002", day("2024-02-02"), day("2024-02-02"), False, 1, 0, None),
    ],
    "card_target_list": [("elm", 1, C3, 50, "app"), ("elm", 2, C4, 50, "app")],
    "customer_conflicts": [(C3, "city", 2, "elm", 1)],
    "contact_audit": [
        ("A", True, 5, 1, 1, 0, 1, 1),
        ("B", False, 1, 0, 0, 0, 0, 0),
        ("CC2025", True, 2, 0, 0, 1, 0, 0),
    ],
    "late_contact_report": [
        *[(day("2025-03-01"), 3, 2, 0, 1, 2), (day("2025-03-02"), 1, 1, 1, 0, None)]
    ],
    "cleaning_rule_impact": [
        (C1, "assets", 1, 31, 30.5),
        (C3, "merged", 2, None, None),
    ],
}

# For large results: a query that selects a representative subset, and its expected rows.
EXPECTED_SUBSETS = {
    "daily_acquisition_series": (
        "SELECT string(full_date), acquisitions, trailing_28_days, running_total FROM {result} "
        "WHERE product_id = 'P002' AND string(full_date) RLIKE '2024-(03-01|12-28|12-29|12-31)'",
        [
            *[("2024-03-01", 0, 0, 1), ("2024-12-28", 0, 2, 3)],
            *[("2024-12-29", 0, 1, 3), ("2024-12-31", 1, 2, 4)],
        ],
    ),
    "customer_month_snapshot": (
        "SELECT month(month_end), * EXCEPT (customer_id, month_end) FROM {result} "
        f"WHERE customer_id = '{C1}' AND month_end > '2024-11-01'",
        [
            (11, 0, 0, 0, 0, None),
            (12, 1, 1, 0, 0, None),
            (1, 3, 2, 2, 2, 7),
            (2, 3, 0, 0, 0, 35),
        ],
    ),
    "feed_quality_profile": (
        "SELECT * EXCEPT (table_name) FROM {result} WHERE column_name RLIKE 'preferred|acqui'",
        [("preferred_channel", 0, 9, 1, 0, 2), ("acquisition_date", 1, 9, 0, 0, 8)],
    ),
    "feed_drift": (
        "SELECT * EXCEPT (table_name) FROM {result} WHERE column_name = 'promotion_type'",
        [("promotion_type", 8, 3, 0.375, 1)],
    ),
    "silver_step_counts": (
        "SELECT * EXCEPT (step) FROM {result}",
        [(step, 10, 0, 7 if step < 5 else 6) for step in range(1, 8)],
    ),
    "gold_reconciliation": (
        "SELECT * FROM {result} WHERE measure NOT LIKE 'dated%'",
        [
            *[("holdings", 10, 10, 0), ("contacts", 6, 6, 0), ("clicks", 4, 4, 0)],
            *[("customers", 5, 6, 1), ("assets", 31, 31, 0), ("budget", 90, 90, 0)],
        ],
    ),
    "contact_profile_as_of": (
        "SELECT update_id, city, marital_status FROM {result}",
        [(1, "ash", "single"), (2, None, None), (3, "yew", "single")],
    ),
    "patch_by_key": (
        "SELECT * FROM {result} WHERE product_id IN ('P001', 'P004')",
        [
            (C1, "P001", "yew", "App", "Single", 1),
            (C2, "P001", "Ash", "SMS", "Single", 0),
            (C4, "P004", "Elm", "???", None, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("reports")
    job_args = (
        spark,
        write_feeds(base_dir / "feeds", **FEEDS),
        Settings(warehouse=str(base_dir)),
    )
    JOBS["clean_build"](*job_args)
    return job_args


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_rows(source, name):
    assert_same_rows(JOBS[name](*source), EXPECTED_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_SUBSETS)
def test_report_subset_matches_expected_rows(spark, source, name):
    query, expected = EXPECTED_SUBSETS[name]
    assert_same_rows(spark.sql(query, result=JOBS[name](*source)), expected)


def test_reminders_are_redundant_only_after_earliest_click(spark, tmp_path):
    messages = [
        make_message(1, "A", None, "1/1/2025", "YES", "20/1/2025"),
        make_message(1, "A", None, "5/1/2025", "YES", "6/1/2025"),
        make_message(1, "A", None, "7/1/2025", "NO"),
        make_message(2, "A", None, "1/1/2025", "YES"),
    ]
    result = JOBS["reminder_response"](
        spark, write_feeds(tmp_path, campaign_interactions=messages)
    )
    assert_same_rows(result, [(1, 2, 0, 1, 0.5), (2, 1, 0, 1, 1.0), (3, 1, 1, 0, None)])


def test_amounts_equal_to_iqr_bounds_are_not_outliers(spark, tmp_path):
    incomes = [
        "-20.01",
        "-20",
        "10",
        "10",
        "15",
        "15",
        "20",
        "20",
        "20",
        "50",
        "50.01",
        None,
    ]
    rows = [holding(n, "P001", income=income) for n, income in enumerate(incomes)]
    result = JOBS["amount_outliers"](
        spark, write_feeds(tmp_path, customer_products=rows)
    )
    expected = [(Decimal("-20.01"), -20, 50), (Decimal("50.01"), -20, 50)]
    assert_same_rows(result.select("amount", "lower_limit", "upper_limit"), expected)
