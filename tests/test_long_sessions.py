"""Test the code paths for very large sessions by lowering the size thresholds."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, when

from footfall.columns import SESSION_ID, URL, VIEW_ID
from footfall.operators import defined_funnels, landing, navigation, quality, visits
from footfall.operators.cohorts import deduplicate_sessions, drop_null_session_ids
from footfall.operators.sequence import SessionSplitPoints, with_next_view
from footfall.operators.skew import SessionSet, find_hot_sessions, join_sessions
from footfall.plans import content, funnels
from footfall.plans import navigation as reports
from footfall.sources.tables import FUNNEL_STEPS, ORDERS, VIEWS
from tests.awkward_shop import MONITOR_SESSION_ID
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    make_dataframe,
    get_physical_plan,
    make_views_from_routes,
)


def test_splits_only_long_sessions_into_balanced_chunks(spark):
    session_id = when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 10))
    views = spark.range(90_000).select(
        session_id.alias(SESSION_ID), col("id").alias(VIEW_ID)
    )
    chunked_views = SessionSplitPoints(views, [VIEW_ID], piece_rows=1_000).locate(views)
    chunk_sizes = chunked_views.groupBy(SESSION_ID, "piece").count()
    assert chunk_sizes.agg(F.max("count")).first()[0] < 3_000
    assert_same_rows(
        chunk_sizes.filter("piece > 0").select(SESSION_ID).distinct(), [(-1,)]
    )


def test_heavily_duplicated_view_becomes_split_point(spark):
    rows = make_views_from_routes(["/a", "/b", "/c"])
    views = make_dataframe(spark, VIEWS, rows + [rows[1]] * 5_000).select(
        SESSION_ID, VIEW_ID, URL
    )
    chunked_views = SessionSplitPoints(views, [VIEW_ID], piece_rows=500).locate(views)
    assert chunked_views.filter("NOT is_cut").count() == 2
    transitions = with_next_view(views, [VIEW_ID], piece_rows=500).select(
        URL, f"next_{URL}"
    )
    assert_same_rows(transitions, [("/a", "/b"), ("/b", "/c"), ("/c", None)])


def test_chunk_assignment_prunes_url_column(awkward):
    views = drop_null_session_ids(awkward.views).select(SESSION_ID, VIEW_ID, URL)
    split_points = SessionSplitPoints(views, [VIEW_ID], piece_rows=60)
    assert URL in split_points.rows().columns
    assert URL not in get_physical_plan(split_points.locate(views.drop(URL)))


@pytest.mark.parametrize("piece_rows", [1, 60])
def test_results_are_independent_of_chunk_size(awkward, piece_rows):
    views, data_path = awkward.views, awkward.location
    transitions = navigation.with_transition_share(
        navigation.count_page_transitions(views, piece_rows)
    )
    assert_matches_sql(transitions, reports.page_transitions, data_path)
    exit_metrics = navigation.compute_exit_and_dwell_metrics(
        views, piece_rows=piece_rows
    )
    assert_matches_sql(exit_metrics, reports.page_exits_and_dwell, data_path)
    page_values = navigation.compute_page_value(views, awkward.orders, piece_rows)
    assert_matches_sql(page_values, reports.page_value, data_path)


@pytest.mark.parametrize("long_session_rows", [1, 6])
def test_ordered_funnels_aggregate_long_sessions_in_blocks(awkward, long_session_rows):
    result = defined_funnels.compute_ordered_funnels(
        awkward.views, awkward.funnel_steps, long_session_rows
    )
    assert_matches_sql(result, funnels.ordered_funnels, awkward.location)


def test_view_matches_at_most_one_funnel_step(spark):
    steps = make_dataframe(
        spark, FUNNEL_STEPS, [("again", step_no, "/a") for step_no in (1, 2, 3)]
    )
    views = make_dataframe(
        spark, VIEWS, make_views_from_routes(["/a"], ["/a", "/b", "/a"]) * 2
    )
    assert_same_rows(
        defined_funnels.compute_ordered_funnels(views, steps),
        [("again", 1, 2, 1), ("again", 2, 1, 1), ("again", 3, 0, 0)],
    )


def test_top_routes_include_long_routes(awkward):
    result = navigation.get_top_routes(
        awkward.views, awkward.orders, 100, long_route_bytes=25
    )
    assert_matches_sql(result, reports.top_paths, awkward.location)


def test_long_routes_are_grouped_by_text_and_can_outrank_short_routes(spark):
    short_route = ["/z"]
    long_route = ["/a", "/b", "/c"]
    views = make_dataframe(
        spark,
        VIEWS,
        make_views_from_routes(
            short_route, short_route, long_route, ["/a > /b", "/c"], ["/c", "/b", "/a"]
        ),
    )
    result = navigation.get_top_routes(
        views, make_dataframe(spark, ORDERS, []), limit=1, long_route_bytes=8
    )
    assert_same_rows(result, [(1, "/a > /b > /c", 2, 0)])


@pytest.mark.parametrize("piece_rows", [1, 10_000])
def test_route_digests_match_only_for_identical_text(spark, piece_rows):
    forward_route = ["/a", "", "/b"] * 20
    reverse_route = ["/b", "", "/a"] * 20
    rows = make_views_from_routes(
        forward_route,
        ["/a >  > /b"] * 20,
        reverse_route,
        forward_route[1:] + forward_route[:1],
        forward_route,
    )
    views = make_dataframe(spark, VIEWS, rows + rows[:7]).select(
        SESSION_ID, VIEW_ID, URL
    )
    digests = [
        row.digest
        for row in sorted(navigation.compute_route_digests(views, piece_rows).collect())
    ]
    assert [digests.index(digest) for digest in digests] == [0, 0, 2, 3, 0]


@pytest.mark.parametrize("hot_rows", [2, 100])
def test_landing_pages_by_time_are_independent_of_skew_threshold(
    awkward, as_if_large, hot_rows
):
    landings = landing.get_landing_pages_by_time(awkward.views, hot_rows)
    assert "WindowGroupLimit" in get_physical_plan(landings)
    assert "SortMergeJoin" not in get_physical_plan(landings)
    assert_matches_sql(landings, content.landing_by_time, awkward.location)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(awkward, as_if_large, how):
    views = awkward.views.repartition(11)
    sessions = deduplicate_sessions(awkward.sessions, "utm_source")
    assert find_hot_sessions(views, min_rows=100)[0] == MONITOR_SESSION_ID
    salted = join_sessions(views, sessions, how, hot_rows=100)
    assert "salt" in get_physical_plan(salted)
    assert_same_rows(salted, views.join(sessions, SESSION_ID, how))


def test_salting_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates = spark.range(64_000, numPartitions=16).select(
        (col("id") * 0).alias(SESSION_ID)
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_sessions(
            duplicates, spark.range(9).toDF(SESSION_ID), hot_rows=1_000
        )
        partition_counts = joined.groupBy(spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(row["count"] for row in partition_counts) == 64_000
    assert max(row["count"] for row in partition_counts) < 32_000


def test_session_set_results_match_with_and_without_broadcast(awkward, as_if_large):
    converted_sessions = (
        drop_null_session_ids(awkward.orders).select(SESSION_ID).distinct()
    )
    broadcast_set = SessionSet(converted_sessions)
    shuffle_set = SessionSet(converted_sessions, max_broadcast=3)
    assert_same_rows(
        shuffle_set.inside(awkward.views), broadcast_set.inside(awkward.views)
    )
    assert_same_rows(
        shuffle_set.outside(awkward.views), broadcast_set.outside(awkward.views)
    )
    assert_same_rows(
        shuffle_set.flag(awkward.views, "bought"),
        broadcast_set.flag(awkward.views, "bought"),
    )


def test_peak_views_match_brute_force_across_second_and_day_boundaries(spark):
    rng = random.Random(1)
    offsets_by_session = {
        session_id: [rng.randrange(500) / 2 for _ in range(150)]
        for session_id in range(20)
    }
    events = [
        (session_id, offset)
        for session_id in offsets_by_session
        for offset in offsets_by_session[session_id]
    ]
    rows = [
        (view_id, make_timestamp("1969-12-31 23:58", offset), session_id, "/a")
        for view_id, (session_id, offset) in enumerate(events)
    ]
    expected = [
        (
            session_id,
            150,
            max(sum(start <= t < start + 2 for t in offsets) for start in offsets),
        )
        for session_id, offsets in offsets_by_session.items()
    ]
    peaks = quality.compute_peak_views(
        make_dataframe(spark, VIEWS, rows * 2), span_seconds=2
    )
    assert_same_rows(peaks, expected)


def test_gap_equal_to_inactivity_timeout_does_not_split_visit(spark):
    timestamps = [
        make_timestamp("2013-01-01", seconds) for seconds in (0, 1800, 3600.000001)
    ]
    views = make_dataframe(
        spark,
        VIEWS,
        [(view_id, ts, 1, None) for view_id, ts in enumerate(timestamps)] * 2,
    )
    assert_same_rows(
        visits.sessionize_views(views),
        [(1, timestamps[0], timestamps[1], 2), (1, timestamps[2], timestamps[2], 1)],
    )
