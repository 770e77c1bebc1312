"""Compare the page Markov chain with a dense-matrix reference built from SQL transition counts."""

import random
from functools import cache

import numpy as np
import pytest

from footfall.models import linear_system
from footfall.models.markov import PageMarkovChain
from footfall.plans import navigation, shop
from footfall.sources.scratch import create_literal_table
from footfall.sources.tables import VIEWS
from tests.support import (
    make_dataframe,
    run_reference_query,
    recorded_writes,
    collect_sorted_rows,
    make_views_from_routes,
)


class DenseChain:
    def __init__(self, data):
        transitions = run_reference_query(
            data, "SELECT from_url, to_url, moves FROM $page_transitions"
        )
        self.urls = sorted({row[0] for row in transitions})
        self.index = {url: i for i, url in enumerate(self.urls)}
        self.moves = np.zeros((len(self.urls), len(self.urls)))
        self.views = np.zeros(len(self.urls))
        for source, target, count in transitions:
            self.views[self.index[source]] += count
            if target is not None:
                self.moves[self.index[source], self.index[target]] = count

    def chances(self, removed_url=None):
        is_goal = np.array([url == shop.THANK_YOU for url in self.urls], dtype=float)
        is_transient = np.array(
            [url not in (shop.THANK_YOU, removed_url) for url in self.urls]
        )
        transition_matrix = self.moves * (is_transient / self.views)[:, None]
        return dict(
            zip(
                self.urls,
                np.linalg.solve(
                    np.eye(len(transition_matrix)) - transition_matrix, is_goal
                ),
            )
        )

    def importance(self):
        num_pages = max(len(self.urls), 1)
        outgoing_counts = self.moves.sum(axis=1, keepdims=True)
        transition_matrix = (
            0.85
            * np.where(
                outgoing_counts > 0,
                self.moves / np.maximum(outgoing_counts, 1),
                1 / num_pages,
            )
            + 0.15 / num_pages
        )
        rank = np.full(len(self.urls), 1 / num_pages)
        for _ in range(250):
            rank = rank @ transition_matrix
        return dict(zip(self.urls, rank))


def test_order_probability_matches_reference(spark, any_data):
    chain = DenseChain(any_data)
    rows = collect_sorted_rows(navigation.page_order_chance(spark, any_data))
    assert [row[:2] for row in rows] == list(zip(chain.urls, chain.views))
    assert {url: probability for url, _, probability in rows} == pytest.approx(
        chain.chances(), abs=1e-10
    )


def test_removal_effect_matches_reference(spark, any_data):
    chain = DenseChain(any_data)
    landing_pages = run_reference_query(
        any_data,
        """SELECT arg_min(pageview_url, website_pageview_id) FROM views
           WHERE website_session_id NOTNULL AND pageview_url NOTNULL GROUP BY website_session_id""",
    )

    @cache
    def compute_expected_conversion(removed_url=None):
        probabilities = chain.chances(removed_url)
        return pytest.approx(
            np.mean([probabilities[url] for (url,) in landing_pages]), abs=1e-10
        )

    candidates = [
        (-view_count, url)
        for url, view_count in zip(chain.urls, chain.views)
        if url != shop.THANK_YOU
    ]
    top_urls = sorted(url for _, url in sorted(candidates)[:10])
    effects = collect_sorted_rows(navigation.page_removal_effect(spark, any_data))
    assert effects == [
        (url, compute_expected_conversion(), compute_expected_conversion(url))
        for url in top_urls
    ]


def test_pagerank_matches_reference(spark, any_data):
    ranks = dict(collect_sorted_rows(navigation.page_importance(spark, any_data)))
    assert ranks == pytest.approx(DenseChain(any_data).importance(), rel=1e-9)


def test_goal_probability_converges_on_cycles_and_long_paths(spark):
    cyclic_route = [f"/probe/{n}" for n in range(50)] * 400
    alternating_route = ["/on", "/off"] * 10_000
    linear_route = [f"/archive/{n}" for n in range(1_000)]
    routes = [
        [*route, "/goal"] for route in (cyclic_route, alternating_route, linear_route)
    ]
    views = make_dataframe(
        spark, VIEWS, make_views_from_routes(*routes, ["/lost", "/lost", "/gone"])
    )
    probabilities = {
        row[0]: row[2] for row in PageMarkovChain(views).goal_chance("/goal").collect()
    }
    assert probabilities.pop("/lost") == probabilities.pop("/gone") == 0
    assert probabilities == pytest.approx(dict.fromkeys(probabilities, 1.0), abs=1e-8)


def test_chain_without_high_traffic_pages_matches_reference(awkward, as_if_large):
    rows = (
        PageMarkovChain(awkward.views, busy_share=1)
        .goal_chance(shop.THANK_YOU)
        .collect()
    )
    expected = DenseChain(awkward.location).chances()
    assert {row[0]: row[2] for row in rows} == pytest.approx(expected, abs=1e-10)


def test_solver_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(linear_system, "SAFETY_PASSES", 2)
    views = make_dataframe(
        spark,
        VIEWS,
        make_views_from_routes(["/a", "/b", "/goal"], ["/b", "/a"], ["/a"]),
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        PageMarkovChain(views, busy_share=1).goal_chance("/goal")


def test_solver_converges_with_high_and_low_traffic_nodes(spark):
    rng = random.Random(3)
    num_nodes = 40
    weights = np.zeros((num_nodes, num_nodes))
    for i in range(num_nodes):
        weights[i, rng.sample(range(num_nodes), 3)] = 0.08
    unknowns = [(str(i), float(i % 3), i < 4) for i in range(num_nodes)]
    terms = [(str(i), str(j), 0.08) for i, j in np.argwhere(weights)]
    solution = linear_system.solve(
        create_literal_table(
            spark, unknowns, "node string, constant double, busy boolean"
        ),
        create_literal_table(
            spark, terms, "node string, neighbour string, weight double"
        ),
        zeroed=[[], ["2"]],
    )
    free_mask = np.array([np.ones(num_nodes), np.arange(num_nodes) != 2])[:, :, None]
    expected = np.linalg.solve(
        np.eye(num_nodes) - free_mask * weights,
        free_mask * (np.arange(num_nodes) % 3)[:, None],
    )
    actual = {(row.system, int(row.node), 0): row.value for row in solution.collect()}
    assert actual == pytest.approx(dict(np.ndenumerate(expected)), abs=1e-10)


def test_iterations_write_one_row_per_page_excluding_rare_pages(spark):
    routes = [["/a", f"/rare/{n}", "/b", "/goal"][: 3 + n % 2] for n in range(200)]
    chain = PageMarkovChain(
        make_dataframe(spark, VIEWS, make_views_from_routes(*routes)), busy_share=0.1
    )
    with recorded_writes() as writes:
        effects = collect_sorted_rows(chain.removal_effect("/goal", 3))
    expected = [("/a", 0.5, 0), ("/b", 0.5, 0), ("/rare/0", 0.5, 0.4975)]
    assert effects == [pytest.approx(row, abs=1e-10) for row in expected]
    assert {write.rows for write in writes if "/solution-" in write.path} == {4}


def test_small_graph_pagerank_ignores_high_shuffle_partition_count(spark):
    views = make_dataframe(spark, VIEWS, make_views_from_routes(["/a", "/b", "/a"]))
    chain = PageMarkovChain(views, busy_share=1)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "601")
    try:
        with recorded_writes() as writes:
            ranks = dict(chain.importance().collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert ranks == pytest.approx({"/a": 0.5, "/b": 0.5})
    plans = "".join(write.plan for write in writes if "/solution-" in write.path)
    assert f", {spark.sparkContext.defaultParallelism}), REPARTITION_BY_NUM" in plans
