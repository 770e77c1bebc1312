"""Test approximate aggregations against exact results."""

import math

from footfall.jobs.derived_tables import approx_page_reach
from footfall.operators import sketches
from footfall.plans import estimates
from tests.support import run_reference_query, collect_sorted_rows


def assert_estimates(estimated, exact, usual, share, worst):
    """Assert that the estimated counts in the last column are within tolerance.

    ``usual`` and ``worst`` are (relative, absolute) error bounds. At least a fraction ``share``
    of the rows must be within ``usual``, and all rows must be within ``worst``.
    """
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows}
        for rows in (collect_sorted_rows(estimated), exact)
    )
    assert estimated.keys() == exact.keys()

    def count_within_tolerance(rel_tol, abs_tol):
        return sum(
            abs(estimated[k] - n) <= max(rel_tol * n, abs_tol) for k, n in exact.items()
        )

    assert count_within_tolerance(*usual) >= share * len(exact)
    assert count_within_tolerance(*worst) == len(exact)


def test_page_reach(spark, any_data, tmp_path):
    exact = run_reference_query(
        any_data,
        """SELECT pageview_url, period, count(DISTINCT website_session_id)
           FROM (SELECT *, unnest([strftime(created_at, '%Y-%m'), 'all']) AS period FROM views)
           WHERE pageview_url IS NOT NULL AND website_session_id IS NOT NULL GROUP BY ALL""",
    )
    reach = approx_page_reach(spark, any_data, str(tmp_path))
    assert_estimates(reach, exact, usual=(0.05, 2), share=0.99, worst=(0.15, 3))
    assert all(str(tmp_path / "daily_reach") in path for path in reach.inputFiles())


def test_merging_sketches_of_overlapping_batches_does_not_double_count(awkward):
    full_sketches = sketches.build_daily_reach_sketches(awkward.views)
    overlap_sketches = sketches.build_daily_reach_sketches(
        awkward.views.filter("website_pageview_id < 0")
    )
    expected = collect_sorted_rows(sketches.estimate_page_reach(full_sketches))
    combined = sketches.estimate_page_reach(full_sketches.union(overlap_sketches))
    assert_estimates(combined, expected, usual=(0.01, 0), share=1, worst=(0.01, 0))


def test_monthly_funnel(spark, any_data):
    exact = run_reference_query(
        any_data,
        """SELECT strftime(created_at, '%Y-%m'), step_no, count(DISTINCT website_session_id)
           FROM (SELECT *, 0 AS step_no FROM views UNION ALL BY NAME
                 SELECT * FROM views JOIN $checkout_steps USING (pageview_url))
           WHERE website_session_id IS NOT NULL GROUP BY ALL""",
    )
    funnel = estimates.approx_monthly_funnel(spark, any_data)
    assert_estimates(funnel, exact, usual=(0.03, 2), share=0.95, worst=(0.1, 3))


def test_session_quantiles(spark, any_data):
    exact = run_reference_query(
        any_data,
        """SELECT utm_source, list_sort(list(depth)), list_sort(list(seconds))
           FROM sessions JOIN (
               SELECT website_session_id, count(*) AS depth,
                      (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS seconds
               FROM views GROUP BY ALL) USING (website_session_id)
           GROUP BY ALL""",
    )
    exact = {source: values for source, *values in exact}
    quantiles = collect_sorted_rows(estimates.approx_session_quantiles(spark, any_data))
    assert [row[:2] for row in quantiles] == [
        (source, p) for source in exact for p in (50, 90, 99)
    ]
    for source, pct, size, *estimated in quantiles:
        min_rank = math.floor(size * (pct - 0.5) / 100)
        max_rank = math.ceil(size * (pct + 0.5) / 100)
        for estimate, values in zip(estimated, exact[source], strict=True):
            assert size == len(values)
            assert estimate in values[max(min_rank, 1) - 1 : max_rank]


def assert_heavy_hitters(reported, counts):
    total = sum(counts.values())
    assert {url for url, n in counts.items() if n >= 0.002 * total} <= {
        row[0] for row in reported
    }
    for url, approx_views, total_views in reported:
        assert total_views == total
        assert counts[url] >= 0.001 * total
        assert abs(approx_views - counts[url]) <= 0.001 * total


def test_heavy_hitter_pages(spark, any_data):
    counts = run_reference_query(
        any_data,
        """SELECT pageview_url, count(*) FROM website_pageviews
           WHERE pageview_url NOTNULL GROUP BY ALL""",
    )
    assert_heavy_hitters(
        collect_sorted_rows(estimates.approx_heavy_pages(spark, any_data)), dict(counts)
    )


def test_finds_heavy_hitters_at_threshold_when_long_tail_exceeds_sketch_size(spark):
    views = spark.range(400_000).selectExpr(
        "concat('/', CASE WHEN id % 500 < 20 THEN -1 - id % 500 ELSE id END) AS pageview_url"
    )
    counts = dict(collect_sorted_rows(views.groupBy("pageview_url").count()))
    assert_heavy_hitters(
        collect_sorted_rows(sketches.find_heavy_hitter_pages(views, 0.002)), counts
    )
