"""Test streaming jobs: out-of-order data across restarts, empty batches and query plans."""

import re
from datetime import date

import pytest

from footfall import catalog
from footfall.operators import lookup
from footfall.sources.tables import ORDERS, VIEWS
from footfall.streaming.base import read_file_stream
from tests.support import (
    assert_same_rows,
    make_timestamp,
    recorded_writes,
    find_shuffles_with_column,
    write_rows,
)


class StreamHarness:
    """Write input files for a streaming job and restart the job on each run."""

    def __init__(self, name, clickstream, base_dir):
        self._new_job = lambda: catalog.STREAMS[name](
            clickstream, str(base_dir / "job")
        )
        self._inbox = base_dir / "inbox"
        self._deliveries = 0
        self.inputs = self._new_job().inputs

    def deliver(self, table, rows):
        self._deliveries += 1
        write_rows(
            self._inbox / table.name / f"{self._deliveries}.parquet", table, rows
        )

    def run(self):
        job = self._new_job()
        sources = [(str(self._inbox / table.name), table) for table in job.inputs]
        job.catch_up(*(read_file_stream(job.spark, *source) for source in sources))
        return job.result()


def test_late_view_reassigns_session_and_retracts_previous_aggregate(awkward, tmp_path):
    harness = StreamHarness("entry_bounce", awkward, tmp_path)
    harness.deliver(VIEWS, [(2, make_timestamp("2013-01-02"), 1, "/second")])
    assert_same_rows(harness.run(), [(date(2013, 1, 2), "/second", 1, 1, 1.0)])
    harness.deliver(VIEWS, [(1, make_timestamp("2013-01-01"), 1, None)])
    assert_same_rows(harness.run(), [(date(2013, 1, 1), None, 1, 0, 0.0)])


def test_late_view_merges_two_visits(awkward, tmp_path):
    first_view, middle_view, last_view = (
        (i, make_timestamp("2013-01-01", 1800 * i), 1, "/a") for i in range(3)
    )
    harness = StreamHarness("visits", awkward, tmp_path)
    harness.deliver(VIEWS, [first_view, last_view])
    assert harness.run().count() == 2
    harness.deliver(VIEWS, [middle_view, last_view])
    assert_same_rows(harness.run(), [(1, first_view[1], last_view[1], 3)])


@pytest.mark.parametrize("name", catalog.STREAMS)
def test_empty_batch_leaves_result_and_spark_conf_unchanged(awkward, tmp_path, name):
    original_conf = awkward.spark.conf.getAll
    harness = StreamHarness(name, awkward, tmp_path)
    for table in harness.inputs:
        harness.deliver(table, [])
    assert harness.run().isEmpty()
    assert awkward.spark.conf.getAll == original_conf


def test_incoming_views_and_orders_are_sorted_once(awkward, tmp_path):
    harness = StreamHarness("abandoned_carts", awkward, tmp_path)
    harness.deliver(
        VIEWS,
        [
            (2, make_timestamp("2013-01-03"), 2, None),
            (1, make_timestamp("2013-01-01"), 1, "/cart"),
        ]
        * 2,
    )
    harness.deliver(ORDERS, [(1, make_timestamp("2013-01-01"), None, None)])
    with recorded_writes() as writes:
        assert_same_rows(harness.run(), [(1, 1, make_timestamp("2013-01-01"), "/cart")])
    for table in harness.inputs:
        (plan,) = (write.plan for write in writes if f"/{table.name}/" in write.path)
        assert len(re.findall(r"^\(\d+\) Sort$", plan, re.MULTILINE)) == 1


def test_abandoned_carts_shuffles_views_once_without_broadcast(
    awkward, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    events = [(0, "/cart"), (86_400, "/next-day"), (86_401, "/too-late")]
    harness = StreamHarness("abandoned_carts", awkward, tmp_path)
    harness.deliver(
        VIEWS,
        [
            (offset, make_timestamp("2013-01-01 23:00", offset), 1, url)
            for offset, url in events
        ],
    )
    harness.deliver(ORDERS, [])
    with recorded_writes() as writes:
        assert_same_rows(
            harness.run(), [(0, 1, make_timestamp("2013-01-01 23:00"), "/next-day")]
        )
    (plan,) = (write.plan for write in writes if "/result/" in write.path)
    assert len(find_shuffles_with_column(plan, "pageview_url")) == 1
