"""Validate models against held-out data or their defining mathematical properties."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, floor, lit, log, log2, pmod

from footfall import Clickstream, Period
from footfall.columns import SESSION_ID
from footfall.models import bootstrap, forecast, logistic, segments, uplift
from footfall.operators.cohorts import filter_by_period
from footfall.plans import experiments, predictions, shop
from footfall.sources.scratch import create_literal_table
from footfall.sources.tables import ORDERS, SESSIONS, VIEWS
from tests import awkward_shop
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_dataframe,
    get_physical_plan,
    run_reference_query,
    collect_sorted_rows,
    write_data_set,
)

ORDER_OUTCOMES = """
    SELECT website_session_id, (bought > 0)::INT, created_at < TIMESTAMP '2013-10-01',
           coalesce(device_type = 'mobile', false)
    FROM $sessions_with_orders"""

CART_OUTCOMES = """
    WITH carts AS (SELECT website_session_id, min(website_pageview_id) AS cart FROM views
                   WHERE pageview_url = '/cart' GROUP BY ALL),
         so_far AS (SELECT website_session_id, count(*) AS n FROM views
                    JOIN carts USING (website_session_id)
                    WHERE website_pageview_id <= cart GROUP BY ALL)
    SELECT website_session_id, (bought = 0)::INT, n, created_at < TIMESTAMP '2013-10-01',
           coalesce(device_type = 'mobile', false)
    FROM $sessions_with_orders JOIN so_far USING (website_session_id)"""

SCORERS = [
    pytest.param(predictions.order_propensity, ORDER_OUTCOMES, id="order"),
    pytest.param(predictions.cart_abandonment_risk, CART_OUTCOMES, id="cart"),
]


def log_loss(labels, probabilities):
    labels = np.array(labels)
    probabilities = np.array(probabilities)
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


@pytest.mark.parametrize(("scorer", "outcomes"), SCORERS)
def test_scores_outperform_per_device_baseline(
    spark, large_shop_data, scorer, outcomes
):
    examples = run_reference_query(large_shop_data, outcomes)
    base_rates = {
        is_mobile: np.mean(
            [row[1] for row in examples if row[-2] and row[-1] == is_mobile]
        )
        for is_mobile in (False, True)
    }
    holdout_rows = [row for row in examples if not row[-2]]
    scores = collect_sorted_rows(scorer(spark, large_shop_data))
    assert [row[:-1] for row in scores] == [row[:-2] for row in holdout_rows]
    labels = [row[1] for row in holdout_rows]
    baseline_loss = log_loss(labels, [base_rates[row[-1]] for row in holdout_rows])
    assert log_loss(labels, [row[-1] for row in scores]) < 0.99 * baseline_loss


@pytest.mark.parametrize(("scorer", "outcomes"), SCORERS)
def test_scores_do_not_leak_future_data(
    spark, awkward_data, tmp_path, scorer, outcomes
):
    scores = collect_sorted_rows(scorer(spark, awkward_data))
    holdout_rows = [
        row[:-2] for row in run_reference_query(awkward_data, outcomes) if not row[-2]
    ]
    assert [row[:-1] for row in scores] == holdout_rows
    assert scores and all(0 < row[-1] < 1 for row in scores)

    tables = dict(awkward_shop.tables())
    scored_session_ids = {row[0] for row in scores} & {
        view[2] for view in tables[VIEWS]
    }
    tables[ORDERS] = [
        order for order in tables[ORDERS] if order[2] not in scored_session_ids
    ]
    tables[VIEWS] = tables[VIEWS] + [
        (2**63 - 1 - i, make_timestamp("2014-03-01"), session_id, shop.THANK_YOU)
        for i, session_id in enumerate(scored_session_ids)
    ]
    new_scores = collect_sorted_rows(scorer(spark, write_data_set(tmp_path, tables)))
    assert [row[1] for row in new_scores] != [row[1] for row in scores]
    assert [row[-1] for row in new_scores] == [row[-1] for row in scores]


@pytest.mark.parametrize(
    "report",
    [
        predictions.order_propensity,
        predictions.cart_abandonment_risk,
        predictions.bounce_drivers,
        experiments.lander_uplift,
        experiments.lander_uplift_holdout,
    ],
)
def test_single_class_or_empty_training_data_returns_no_rows(
    spark, empty_data, tmp_path, report
):
    session_starts = list(
        enumerate(
            [
                make_timestamp("2012-07-01"),
                make_timestamp("2012-07-02"),
                make_timestamp("2014-01-01"),
            ]
        )
    )
    single_class_tables = {
        SESSIONS: [
            (i, ts, "gsearch", "nonbrand", None, None, None) for i, ts in session_starts
        ],
        VIEWS: [(i, ts, i, shop.CART if i else shop.HOME) for i, ts in session_starts],
    }
    assert report(spark, write_data_set(tmp_path, single_class_tables)).isEmpty()
    assert report(spark, empty_data).isEmpty()


def test_classifier_converges_or_raises_and_scores_without_shuffle(spark, monkeypatch):
    tag = floor(log2(col("id") + 1))
    label = (pmod(F.hash("id"), lit(20)) <= tag).cast("int")
    training_df = spark.range(50_000).select(tag.alias("tag"), label.alias("hit"))

    def fit_and_score():
        return logistic.Classifier(
            training_df, "hit", logistic.Features(["tag"]), 1.0
        ).score(training_df, "p")

    result = fit_and_score()
    assert "Exchange" not in get_physical_plan(result)
    # At the optimum, a tag's coefficient equals its residual sum, so logit - sum = intercept.
    intercept = first(log(col("p") / (1 - col("p")))) - F.sum(col("hit") - col("p"))
    assert (
        np.ptp([row[1] for row in result.groupBy("tag").agg(intercept).collect()])
        < 0.02
    )

    monkeypatch.setattr(logistic, "SAFETY_PASSES", 5)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_and_score()


@pytest.mark.parametrize("data", ["shop_data", "awkward_data"])
def test_bounce_odds_ratios_minimize_regularized_loss(spark, request, data):
    data = request.getfixturevalue(data)
    terms = [
        "intercept",
        "lander_1",
        "lander_2",
        "mobile",
        "nonbrand",
        "brand",
        "bsearch",
    ]
    rows = run_reference_query(
        data,
        """SELECT depth = 1, true, landing_page = '/lander-1', landing_page = '/lander-2',
                  device_type = 'mobile', utm_campaign = 'nonbrand', utm_campaign = 'brand',
                  utm_source = 'bsearch'
           FROM sessions JOIN $all_landings USING (website_session_id)
           WHERE landing_page IN ('/home', '/lander-1', '/lander-2')""",
    )
    examples = np.array([[bool(value) for value in row] for row in rows], dtype=float)
    bounced = examples[:, 0]
    design_matrix = examples[:, 1:]
    result = {
        row.term: row for row in predictions.bounce_drivers(spark, data).collect()
    }
    assert [result[term].sessions for term in terms] == design_matrix.sum(
        axis=0
    ).tolist()
    weights = np.log([result[term].odds_ratio for term in terms])
    gradient = design_matrix.T @ (
        1 / (1 + np.exp(-design_matrix @ weights)) - bounced
    ) + [0, *weights[1:]]
    assert np.abs(gradient).max() < 1e-7


def test_odds_ratios_are_finite_under_perfect_separation(spark):
    is_even = col("id") % 2 == 0
    terms = {"even": is_even, "never": lit(None).cast("boolean")}
    result = logistic.odds_ratios(spark.range(10**6), is_even, terms)
    odds_ratios = {row.term: row.odds_ratio for row in result.collect()}
    assert 1e6 < odds_ratios["even"] < 1e12
    assert odds_ratios["never"] == 1


def compute_within_cluster_sse(points, labels):
    return sum(
        points[labels == label].var(axis=0).sum() * np.sum(labels == label)
        for label in set(labels)
    )


@pytest.mark.parametrize("data", ["shop_data", "awkward_data"])
def test_segmentation_converges_to_compact_clusters(spark, request, data):
    data = request.getfixturevalue(data)
    rows = collect_sorted_rows(predictions.session_segments(spark, data))
    assert [row[:-1] for row in rows] == run_reference_query(
        data,
        """SELECT website_session_id, count(*),
                  (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000,
                  count(DISTINCT step_no)
           FROM views LEFT JOIN $checkout_steps USING (pageview_url)
           WHERE website_session_id NOTNULL GROUP BY ALL""",
    )
    _, depth, seconds, steps, segment_ids = np.array(rows).T
    points = np.column_stack([np.log(depth), np.log1p(seconds), steps])
    points /= points.std(axis=0)
    assert set(segment_ids) == set(range(5))
    centroids = np.array([points[segment_ids == i].mean(axis=0) for i in range(5)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_centroid == segment_ids) >= 0.99
    assert compute_within_cluster_sse(points, segment_ids) < compute_within_cluster_sse(
        points, np.digitize(depth, [2, 3, 5, 8])
    )


@pytest.mark.parametrize(
    ("durations", "used"), [([], 0), ([5] * 9, 1), ([1, 9], 2), (range(120), 5)]
)
def test_segments_are_populated_when_session_depth_is_constant(spark, durations, used):
    views = [
        (
            2 * session_id + view_index,
            make_timestamp("2013-01-01", view_index * seconds),
            session_id,
            "/a",
        )
        for session_id, seconds in enumerate(durations)
        for view_index in (0, 1)
    ]
    result = segments.session_segments(
        make_dataframe(spark, VIEWS, views), shop.CHECKOUT
    ).collect()
    assert len(result) == len(durations)
    assert {row.segment for row in result} == set(range(used))


@pytest.mark.parametrize("data", ["shop_data", "large_shop_data"])
def test_forecast_outperforms_recent_weekday_mean(spark, request, data):
    data = request.getfixturevalue(data)
    session_counts = Counter(
        run_reference_query(data, "SELECT utm_source, created_at::DATE FROM sessions")
    )
    start = date.fromisoformat(predictions.FORECAST_START)
    forecast_error = baseline_error = 0
    rows = collect_sorted_rows(predictions.traffic_forecast(spark, data))
    for source, day, actual, predicted in rows:
        first_matching_weekday = start + timedelta((day - start).days % 7)
        weekday_mean = np.mean(
            [
                session_counts[source, first_matching_weekday - timedelta(weeks=lag)]
                for lag in (1, 2, 3, 4)
            ]
        )
        assert actual == session_counts[source, day] and predicted >= 0
        forecast_error += abs(predicted - actual)
        baseline_error += abs(weekday_mean - actual)
    assert len(rows) == 28 * len(
        {source for source, day in session_counts if day < start}
    )
    assert forecast_error < baseline_error


def test_forecast_does_not_leak_future_data(spark, any_data):
    sessions = Clickstream(spark, any_data).sessions
    start = predictions.FORECAST_START
    full_data_forecast, history_only_forecast = (
        forecast.forecast_sessions(df, ["utm_source"], start).drop("actual_sessions")
        for df in (sessions, filter_by_period(sessions, Period.before(start)))
    )
    assert_same_rows(full_data_forecast, history_only_forecast)


@pytest.mark.parametrize("data", ["shop_data", "awkward_data"])
def test_lift_interval_matches_reference_bootstrap(spark, request, data):
    data = request.getfixturevalue(data)
    (_, control), (_, treatment) = run_reference_query(
        data,
        """SELECT landing_page, list(bought ORDER BY bought) FROM $session_landing_pages
           JOIN $sessions_with_orders USING (website_session_id) GROUP BY ALL""",
    )
    rng = np.random.default_rng(5)
    control_means, treatment_means = (
        rng.choice(arm, (8_000, len(arm))).mean(axis=1) for arm in (control, treatment)
    )
    bounds = np.percentile(treatment_means - control_means, [1.5, 3.5, 96.5, 98.5])
    row = experiments.lander_lift_interval(spark, data).first()
    assert row[:3] == (
        len(control),
        len(treatment),
        pytest.approx(np.mean(treatment) - np.mean(control)),
    )
    assert (
        bounds[0] <= row.lift_low <= bounds[1]
        and bounds[2] <= row.lift_high <= bounds[3]
    )
    assert experiments.lander_lift_interval(spark, data).first() == row


def test_lift_is_null_if_an_arm_is_empty(spark):
    control_sessions = create_literal_table(
        spark, [("/old", 1)], "landing_page string, order_count bigint"
    )
    assert_same_rows(
        bootstrap.lift_interval(control_sessions, "/old", "/new"),
        [(1, 0, None, None, None)],
    )


@pytest.fixture(scope="module")
def split_test(spark):
    """Simulate an A/B test where the new page converts better on desktop and worse on mobile."""
    rng = random.Random(2)
    conversion_rates = {("desktop", "/old"): 0.1, ("desktop", "/new"): 0.2}
    conversion_rates |= {("mobile", "/old"): 0.15, ("mobile", "/new"): 0.08}
    assignments = [rng.choice(list(conversion_rates)) for _ in range(20_000)]
    rows = [
        (session_id, *group, int(rng.random() < conversion_rates[group]))
        for session_id, group in enumerate(assignments)
    ]
    schema = f"{SESSION_ID} bigint, device string, landing_page string, ordered int"
    return create_literal_table(spark, rows, schema)


def test_uplift_model_recommends_best_page_per_device(spark, split_test):
    devices = [("desktop",), ("mobile",), ("watch",), (None,)]
    visitors = create_literal_table(spark, devices, "device string")
    model = uplift.PageUpliftModel(split_test, ["device"], "/old", "/new")
    recommendations = {row.device: row for row in model.choose(visitors).collect()}
    assert (
        recommendations["desktop"].best_page,
        recommendations["mobile"].best_page,
    ) == ("/new", "/old")
    assert recommendations["desktop"].uplift == pytest.approx(0.1, abs=0.02)
    assert recommendations["mobile"].uplift == pytest.approx(-0.07, abs=0.02)
    assert (
        abs(recommendations["watch"].uplift) < 0.02
        and abs(recommendations[None].uplift) < 0.02
    )


def test_predicted_uplift_matches_observed_holdout_uplift(split_test):
    groups = uplift.held_out_uplift(split_test, ["device"], "/old", "/new").collect()
    assert {group.best_page for group in groups} == {"/old", "/new"}
    for group in groups:
        assert abs(group.observed_uplift) > 4 * group.standard_error
        assert (
            abs(group.observed_uplift - group.predicted_uplift)
            < 4 * group.standard_error
        )


def test_recommends_page_for_every_post_experiment_paid_session(spark, awkward_data):
    recommendations = experiments.lander_uplift(spark, awkward_data)
    expected_sql = """SELECT website_session_id FROM sessions WHERE created_at > TIMESTAMP '2012-07-28'
               AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'"""
    valid_df = recommendations.filter(col("best_page").isin(*shop.LANDER_TEST_PAGES))
    valid_df = valid_df.filter(F.abs("uplift") < 1)
    assert_same_rows(
        valid_df.select(SESSION_ID), run_reference_query(awkward_data, expected_sql)
    )
