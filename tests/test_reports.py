"""Compare every exact report with its reference SQL, and check sort order and query plans."""

import re
from unittest import mock

import pytest

from footfall import catalog, crosscheck
from footfall.operators import skew
from footfall.plans import bounce
from footfall.sources import pruning
from footfall.sources.tables import ORDERS, VIEWS
from tests.support import assert_matches_sql, get_physical_plan

EXACT_REPORTS = [
    name for name, report in catalog.REPORTS.items() if crosscheck.has_sql(report)
]

SORT_ORDERS = {
    "lander_bounce_rate": lambda row: -row.bounce_rate_percent,
    "weekly_bounce_rate": lambda row: row.week_start,
    "top_pages": lambda row: -row.pvc,
    "session_depth": lambda row: row.pvc,
    "entry_bounce_rate": lambda row: -row.sessions,
    "ad_content_conversion": lambda row: row.sessions,
    "monthly_gsearch_cvr": lambda row: row.years_months,
    "monthly_campaign_cvr": lambda row: row.years_months,
    "monthly_device_cvr": lambda row: (row[0], row[1] is not None, row[1]),
    "monthly_source_cvr": lambda row: (row[0], row[1] is not None, row[1]),
    "monthly_site_cvr": lambda row: row.years_months,
}


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_report_matches_reference_sql(spark, any_data, name):
    report = catalog.REPORTS[name]
    result = report(spark, any_data)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, report, any_data)


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_report_is_sorted(spark, awkward_data, name):
    sort_keys = list(
        map(SORT_ORDERS[name], catalog.REPORTS[name](spark, awkward_data).collect())
    )
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "name",
    [
        "lander_bounce_rate",
        "first_pageviews",
        "entry_bounce_rate",
        "session_funnel_flags",
        "lander_conversion",
        "device_source_cvr",
        "billing_revenue_lift",
        "funnel_by_landing_page",
        "landing_by_time",
        "clickstream_audit",
    ],
)
def test_large_table_plan_matches_reference_sql(spark, any_data, as_if_large, name):
    assert_matches_sql(
        catalog.REPORTS[name](spark, any_data), catalog.REPORTS[name], any_data
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_pages", [{"website_pageview_id", "pageview_url"}]),
        ("funnel_counts", [{"website_session_id", "pageview_url"}]),
        ("session_landing_pages", [set(VIEWS.columns)]),
        ("lander_bounce_rate", [set(VIEWS.columns)]),
    ],
)
def test_pageview_scans_read_only_required_columns(spark, shop_data, name, columns):
    plan = get_physical_plan(catalog.REPORTS[name](spark, shop_data))
    scans = [node for node in plan.split("\n\n") if f"{VIEWS.name}.parquet" in node]
    schemas = [scan.partition("ReadSchema: ")[2] for scan in scans]
    assert [set(re.findall(r"(\w+):", schema)) for schema in schemas] == columns


@pytest.mark.parametrize("name", ["defined_funnels", "page_test_readout"])
def test_config_tables_are_broadcast_only_within_size_limit(
    awkward, as_if_large, monkeypatch, name
):
    report = catalog.REPORTS[name]
    assert "BroadcastHashJoin" in get_physical_plan(
        report(awkward.spark, awkward.location)
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    shuffled = report(awkward.spark, awkward.location)
    assert "BroadcastHashJoin" not in get_physical_plan(shuffled)
    assert_matches_sql(shuffled, report, awkward.location)


@pytest.mark.parametrize(
    "report",
    [
        bounce.lander_bounce_rate,
        bounce.weekly_bounce_rate,
        bounce.weekly_bounce_by_page,
        bounce.first_pageviews,
        bounce.session_landing_pages,
        bounce.bounced_sessions,
    ],
)
def test_bounce_report_computes_ranges_and_scans_views_once(
    awkward, as_if_large, report
):
    with mock.patch.object(
        pruning, "covering_ranges", wraps=pruning.covering_ranges
    ) as ranges_spy:
        plan = get_physical_plan(report(awkward.spark, awkward.location))
    assert ranges_spy.call_count == plan.count(f"{VIEWS.name}.parquet") == 1


@pytest.mark.parametrize(
    "name", ["device_source_cvr", "device_source_buyer_rate", "lander_conversion"]
)
def test_cohort_filter_is_pushed_down_to_orders_scan(awkward, as_if_large, name):
    plan = get_physical_plan(catalog.REPORTS[name](awkward.spark, awkward.location))
    (scan,) = (node for node in plan.split("\n\n") if f"{ORDERS.name}.parquet" in node)
    assert "GreaterThanOrEqual(website_session_id," in scan


def test_small_config_table_without_statistics_is_broadcast(spark, as_if_large):
    config_df = spark.sparkContext.parallelize([(1,)], 1).toDF("id bigint")
    joined = spark.range(9).join(skew.broadcast_if_small(config_df), "id")
    assert "BroadcastHashJoin" in get_physical_plan(joined)
