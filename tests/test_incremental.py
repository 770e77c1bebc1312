"""Test that arbitrarily split, replayed and interrupted batches match a full rebuild."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from footfall.incremental.daily_conversion import DailyConversion
from footfall.incremental.session_summaries import SessionSummaries
from footfall.sources.tables import ORDERS, SESSIONS, VIEWS
from tests import awkward_shop
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    make_dataframe,
    recorded_writes,
    find_shuffles_with_column,
    stop_at_result,
    make_views_from_routes,
)


def make_batch(spark, table, batch_index):
    return make_dataframe(spark, table, awkward_shop.tables()[table][batch_index::3])


def test_session_summaries(spark, awkward_data, tmp_path):
    def merge_batch(batch_index):
        SessionSummaries(spark, str(tmp_path)).merge(
            make_batch(spark, VIEWS, batch_index)
        )

    merge_batch(2)
    with stop_at_result(), pytest.raises(Stop):
        merge_batch(0)
    for batch_index in (1, 0, 1):
        merge_batch(batch_index)
    result = SessionSummaries(spark, str(tmp_path)).result()
    assert_matches_sql(result, SessionSummaries, awkward_data)


def test_merge_colocates_adjacent_views_and_aggregates_in_one_shuffle(spark, tmp_path):
    views = make_views_from_routes(["/a"] * 100, ["/b"] * 100)
    summaries = SessionSummaries(spark, str(tmp_path))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with recorded_writes() as writes:
            summaries.merge(make_dataframe(spark, VIEWS, views + views[:1] * 20_000))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    row_counts = [
        pq.read_metadata(part).num_rows for part in (tmp_path / "seen").rglob("part-*")
    ]
    assert [count for count in row_counts if count] == [200]
    assert len(find_shuffles_with_column(writes[-1].plan, "website_session_id")) == 1
    result = summaries.result().select("landing_page", "page_count")
    assert_same_rows(result, [("/a", 100), ("/b", 100)])


def test_daily_conversion(spark, awkward_data, tmp_path):
    daily = DailyConversion(spark, str(tmp_path))

    def refresh(batch_index):
        daily.refresh(
            make_batch(spark, SESSIONS, batch_index),
            make_batch(spark, ORDERS, batch_index),
        )

    refresh(2)
    with stop_at_result(), pytest.raises(Stop):
        refresh(0)
    for batch_index in (1, 0, 1):
        refresh(batch_index)
    assert_matches_sql(daily.result(), DailyConversion, awkward_data)


def test_refresh_marks_days_inserted_updated_or_unchanged(spark, tmp_path):
    def make_sessions(*days):
        return make_dataframe(
            spark,
            SESSIONS,
            [(day, make_timestamp(f"2013-01-0{day}"), *[None] * 5) for day in days],
        )

    daily = DailyConversion(spark, str(tmp_path))
    early_order = (1, make_timestamp("2013-01-02"), 3, 500)
    late_order = (2, make_timestamp("2013-01-09"), 1, None)
    daily.refresh(make_sessions(1, 2), make_dataframe(spark, ORDERS, [early_order]))
    assert {row[3:] for row in daily.result().collect()} == {(0, 0, "inserted")}
    daily.refresh(make_sessions(3), make_dataframe(spark, ORDERS, [late_order]))
    assert_same_rows(
        daily.result(),
        [
            (date(2013, 1, 1), None, 1, 1, 0, "updated"),
            (date(2013, 1, 2), None, 1, 0, 0, "unchanged"),
            (date(2013, 1, 3), None, 1, 1, 500, "inserted"),
        ],
    )
