"""Test that the models beat naive baselines on held-out data and handle edge cases."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from bankmart import Settings
from bankmart.models.forecast import acquisition_forecast, forecast_months
from bankmart.models.income import income_imputation
from bankmart.models.journeys import (
    LOST,
    START,
    WON,
    channel_removal_effect,
    compute_removal_effects,
)
from bankmart.models.propensity import click_propensity, upgrade_propensity
from bankmart.models.recommendation import next_product
from bankmart.models.segments import (
    SEGMENT_FEATURES,
    customer_segments,
    segment_profiles,
)
from bankmart.models.uplift import campaign_uplift
from bankmart.plans.clean import CleanTables, clean_build
from bankmart.settings import PRODUCTS
from bankmart.sources.storage import Scratch
from tests.builders import contact, customer, make_df, holding, write_feeds
from tests.compare import assert_same_rows, collect_rows


def build_clean_layer(spark, data_dir, warehouse_dir):
    job_args = spark, data_dir, Settings(warehouse=str(warehouse_dir))
    clean_build(*job_args)
    return job_args


@pytest.fixture(scope="module")
def sample(spark, sample_dir, tmp_path_factory):
    return build_clean_layer(spark, sample_dir, tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="module")
def owned(sample):
    products_by_customer = defaultdict(list)
    for customer_id, code in sorted(
        collect_rows(CleanTables(*sample).holdings, "customer_id", "product_id")
    ):
        products_by_customer[customer_id] += [code] if code in PRODUCTS else []
    return dict(products_by_customer)


def held_out(customer_id):
    return customer_id[-1] in "05"


def area_under_roc(labels_and_scores):
    positive_scores = np.array([score for label, score in labels_and_scores if label])
    negative_scores = np.array(
        [score for label, score in labels_and_scores if not label]
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_click_propensity_meets_auc_and_calibration_thresholds(sample, owned):
    contacts = collect_rows(
        CleanTables(*sample).contacts, "customer_id", "campaign_id", "click_status"
    )
    expected = [
        (customer_id, campaign_id, status == "yes")
        for customer_id, campaign_id, status in contacts
        if status in ("yes", "no") and customer_id in owned and held_out(customer_id)
    ]
    predictions = collect_rows(click_propensity(*sample))
    assert_same_rows([row[:3] for row in predictions], expected)
    assert area_under_roc([row[2:] for row in predictions]) >= 0.64
    assert abs(np.mean([score - clicked for *_, clicked, score in predictions])) <= 0.05


def test_upgrade_propensity_meets_auc_threshold(sample, owned):
    saver_ids = [
        customer_id
        for customer_id, products in owned.items()
        if "P002" in products and held_out(customer_id)
    ]
    expected = [
        (customer_id, "P001" in owned[customer_id]) for customer_id in saver_ids
    ]
    predictions = collect_rows(upgrade_propensity(*sample))
    assert_same_rows([row[:2] for row in predictions], expected)
    assert area_under_roc([row[1:] for row in predictions]) >= 0.65


def test_income_imputation_beats_median_baseline(sample):
    incomes = collect_rows(CleanTables(*sample).customers, "customer_id", "income")
    train_incomes = {
        customer_id: income
        for customer_id, income in incomes
        if income is not None and not held_out(customer_id)
    }
    predictions = collect_rows(income_imputation(*sample))
    assert_same_rows(
        [row[:2] for row in predictions],
        (r for r in incomes if r[0] not in train_incomes),
    )
    assert all(math.isfinite(estimate) for *_, estimate in predictions)
    y_true, y_pred = np.array(
        [row[1:] for row in predictions if row[1] is not None], float
    ).T
    median = float(statistics.median(train_incomes.values()))
    assert np.abs(y_true - y_pred).mean() <= 0.9 * np.abs(y_true - median).mean()


def test_recommendations_beat_popularity_baseline(sample, owned):
    masked = {
        customer_id: (
            products[int(customer_id[1:-1]) % len(products)]
            if held_out(customer_id) and len(products) > 1
            else None
        )
        for customer_id, products in owned.items()
    }
    observed = {
        customer_id: set(products) - {masked[customer_id]}
        for customer_id, products in owned.items()
    }
    popularity = Counter(
        code
        for customer_id, products in owned.items()
        if not held_out(customer_id)
        for code in products
    )
    recommendations = collect_rows(next_product(*sample))
    assert_same_rows(
        [row[:2] for row in recommendations],
        (row for row in masked.items() if 0 < len(observed[row[0]]) < 5),
    )
    assert all(
        recommended in PRODUCTS.keys() - observed[customer_id]
        for customer_id, _, recommended in recommendations
    )
    gains = [
        (recommended == actual)
        - (max(PRODUCTS.keys() - observed[customer_id], key=popularity.get) == actual)
        for customer_id, actual, recommended in recommendations
        if actual
    ]
    assert np.mean(gains) >= 0.03


def test_segments_are_compact(sample):
    customers = collect_rows(
        CleanTables(*sample).customers, "customer_id", *SEGMENT_FEATURES
    )
    features = {row[0]: row[1:] for row in customers}
    assignments = collect_rows(customer_segments(*sample))
    assert_same_rows(
        [r[:2] for r in assignments], ((k, None not in v) for k, v in features.items())
    )
    assert all(
        (segment is not None) == is_complete for _, is_complete, segment in assignments
    )

    points = np.array(
        [features[customer_id] for customer_id, _, segment in assignments if segment],
        float,
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([segment - 1 for *_, segment in assignments if segment])
    assert set(labels) == set(range(6))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_segment_profiles_match_segment_assignments(sample):
    segment_by_customer = dict(
        collect_rows(customer_segments(*sample), "customer_id", "segment")
    )
    features_by_segment = defaultdict(list)
    for customer_id, *features in collect_rows(
        CleanTables(*sample).customers, "customer_id", *SEGMENT_FEATURES
    ):
        features_by_segment[segment_by_customer[customer_id]].append(features)
    expected = [
        (
            segment,
            len(feature_rows),
            *np.nanmean(np.array(feature_rows, float), axis=0).tolist(),
        )
        for segment, feature_rows in features_by_segment.items()
    ]
    assert_same_rows(segment_profiles(*sample), expected)
    assert_same_rows(segment_profiles(*sample[:2]), expected)


def test_fit_warns_at_iteration_limit(sample, monkeypatch):
    monkeypatch.setattr("bankmart.models.linear._MAX_PASSES", 1)
    with pytest.warns(RuntimeWarning, match="limit of 1 passes"):
        upgrade_propensity(*sample)


def test_forecasts_beat_previous_month_baseline(sample):
    clean = CleanTables(*sample)
    city_by_customer = dict(collect_rows(clean.customers, "customer_id", "city"))
    holdings = collect_rows(
        clean.holdings, "customer_id", "product_id", "acquisition_date"
    )
    counts = Counter(
        (product, city_by_customer[customer_id], 12 * day.year + day.month)
        for customer_id, product, day in holdings
        if day and day <= date(2025, 2, 28)
    )
    next_month = 12 * 2025 + 3
    expected_keys = {
        (*key[:2], n)
        for key in counts
        for n in range(next_month - 12, next_month + 1)
        if n > key[2]
    }
    results = {
        (product, city, 12 * month.year + month.month): values
        for product, city, month, *values in collect_rows(acquisition_forecast(*sample))
    }
    actuals = {
        key: counts[key] if key[2] < next_month else None for key in expected_keys
    }
    assert {key: actual for key, (actual, _) in results.items()} == actuals
    assert all(0 <= forecast < math.inf for _, forecast in results.values())
    backtest_keys = [key for key in expected_keys if key[2] < next_month]
    baseline_sse = sum(
        (counts[key] - counts[(*key[:2], key[2] - 1)]) ** 2 for key in backtest_keys
    )
    assert (
        sum((counts[key] - results[key][1]) ** 2 for key in backtest_keys)
        <= 0.9 * baseline_sse
    )


def test_forecast_does_not_leak_target_month(spark):
    rows = [
        ("P001", None, date(2025, 1, 1), 10),
        ("P001", None, date(2025, 2, 1), 1000),
    ]
    monthly_df = make_df(
        spark, "product_id string, city string, month date, count bigint", rows
    )
    result = forecast_months(monthly_df, date(2025, 2, 28)).select("actual", "forecast")
    assert_same_rows(result, [(1000, 12.0), (None, 1201.2)])


def test_held_out_customers_are_excluded_from_training(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        customer_products=[holding(10, "P001", income="900"), holding(10, "P002")],
        campaign_interactions=[contact(10, "A", click_status="YES")],
    )
    job_args = build_clean_layer(spark, data_dir, tmp_path)
    customer_id = customer(10)
    assert collect_rows(click_propensity(*job_args)) == [(customer_id, "A", True, 0.5)]
    assert collect_rows(upgrade_propensity(*job_args)) == [(customer_id, True, 0.5)]
    assert collect_rows(income_imputation(*job_args)) == [(customer_id, 900, None)]
    assert collect_rows(customer_segments(*job_args)) == [(customer_id, False, None)]
    [(_, masked, recommended)] = collect_rows(next_product(*job_args))
    assert masked == "P002" and recommended in PRODUCTS.keys() - {"P001"}


def test_models_retain_customers_with_null_constant_or_extreme_features(
    spark, tmp_path
):
    shared_fields = dict.fromkeys(["total_account_balance", "total_liabilities"], "0")
    shared_fields |= {"dob": "1/1/0001", "join_date": "1/1/9999", "income": "-5"}
    rows = [
        *(holding(n, "P002", **shared_fields) for n in (1, 2)),
        holding(3, "P002", income="9,999,999,999.99"),
        *(
            holding(n, code)
            for n, code in [(3, "P001"), (5, "P002"), (10, "P002"), (10, "P001")]
        ),
    ]
    job_args = build_clean_layer(
        spark, write_feeds(tmp_path, customer_products=rows), tmp_path
    )
    [(first_score,), (second_score,)] = collect_rows(
        upgrade_propensity(*job_args), "score"
    )
    assert 0 < first_score == second_score < 1
    estimates = collect_rows(income_imputation(*job_args), "estimated_income")
    assert [math.isfinite(value) for (value,) in estimates] == [True, True]
    assert_same_rows(
        customer_segments(*job_args).select("segment"), zip([1, 1, None, None, None])
    )


def test_removal_effects_match_direct_solution_on_large_markov_chain(
    spark, monkeypatch
):
    # Build 40 cycles of 15 promotion types. A journey repeats its cycle about 100 times on average.
    transition_counts = []
    for cycle in range(40):
        cycle_states = [f"{cycle}/{n}" for n in range(15)]
        transition_counts += [
            (START, cycle_states[0], cycle + 1),
            (cycle_states[4], WON, 1),
            (cycle_states[9], LOST, 1 + cycle % 3),
        ]
        transition_counts += [
            (state, next_state, 300)
            for state, next_state in zip(
                cycle_states, [*cycle_states[1:], cycle_states[0]]
            )
        ]
    states = [
        START,
        *sorted({state for state, _, _ in transition_counts} - {START}),
        WON,
        LOST,
    ]
    transition_matrix = np.zeros((len(states) - 2, len(states)))
    for state, next_state, count in transition_counts:
        transition_matrix[states.index(state), states.index(next_state)] = count
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)

    def solve_conversion_probability(removed_state):
        transient = np.where(
            np.arange(len(transition_matrix)) == states.index(removed_state),
            0,
            transition_matrix[:, :-2],
        )
        return np.linalg.solve(
            np.eye(len(transition_matrix)) - transient, transition_matrix[:, -2]
        )[0]

    store_calls, original_store = [], Scratch.store
    monkeypatch.setattr(
        Scratch, "store", lambda *args: store_calls.append(1) or original_store(*args)
    )
    transitions_df = make_df(
        spark, "state string, next_state string, count bigint", transition_counts
    )
    actual = dict(
        collect_rows(
            compute_removal_effects(transitions_df),
            "promotion_type",
            "win_chance_without",
        )
    )
    assert len(actual) == 600 and len(store_calls) < 20
    for promotion_type in states[1:-2:37]:
        assert actual[promotion_type] == pytest.approx(
            solve_conversion_probability(promotion_type), rel=1e-9
        )


@pytest.mark.parametrize(("acquired", "effect"), [("2/1/2025", 1.0), (None, None)])
def test_removal_effect_with_single_channel(spark, tmp_path, acquired, effect):
    data_dir = write_feeds(
        tmp_path,
        customer_products=[holding(1, "P003", acquisition_date=acquired)],
        campaign_interactions=[
            contact(1, None, promotion_type="Won", sent_date="2/1/2025")
        ]
        * 2,
    )
    assert collect_rows(channel_removal_effect(spark, data_dir)) == [
        ("won", 1, 0.0, effect)
    ]


def test_uplift_controls_for_selection_bias(spark, tmp_path):
    # Without the campaign, half of the young customers convert and none of the old ones do. Of the
    # 20 young and 10 old customers contacted, only 4 old customers are incremental conversions.
    young, old = range(40), range(100, 200)
    buyers = {*young[::2], *old[:4]}
    rows = [
        holding(
            n,
            "P003",
            dob="1/1/2000" if n in young else "1/1/1950",
            acquisition_date="10/1/2025" if n in buyers else "1/1/2020",
        )
        for n in (*young, *old)
    ]
    contacts = [contact(n, "A", sent_date="1/1/2025") for n in (*young[:20], *old[:10])]
    data_dir = write_feeds(
        tmp_path,
        customer_products=rows,
        campaign_interactions=[*contacts, contact(199, "A")],
    )
    result = campaign_uplift(spark, data_dir).select(
        "contacted", "matched", "observed", "uplift"
    )
    assert_same_rows(result, [(31, 30, 14, 4.0)])
