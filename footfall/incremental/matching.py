"""Incremental join of orders to sessions, where either side may arrive first."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from footfall.columns import CREATED_AT, ORDER_ID, SESSION_ID
from footfall.operators.cohorts import drop_null_session_ids
from footfall.operators.skew import join_sessions
from footfall.sources.stored import AppendTable
from footfall.sources.tables import ORDERS

_SESSION_SCHEMA = (
    "website_session_id bigint, session_start timestamp_ntz, "
    "utm_source string, utm_campaign string, utm_content string"
)


class MatchedBatch(NamedTuple):
    """The output of one batch: new sessions, and orders newly matched to their sessions."""

    sessions: DataFrame
    matched_orders: DataFrame


class OrderMatcher:
    """Stores sessions and orders, and emits each order in the first batch where both sides exist.

    State is stored in Parquet because a stream-stream join would hold both tables on the executors
    indefinitely, with all orders for a hot session key in one partition.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._sessions = AppendTable(
            spark, f"{path}/sessions", _SESSION_SCHEMA, [SESSION_ID]
        )
        self._orders = AppendTable(spark, f"{path}/orders", ORDERS.ddl(), [ORDER_ID])

    def apply(
        self, batch_id: int, sessions: DataFrame, orders: DataFrame
    ) -> MatchedBatch:
        sessions = sessions.withColumnRenamed(CREATED_AT, "session_start")
        new_sessions = self._sessions.append_unseen(batch_id, sessions)
        new_orders = self._orders.append_unseen(batch_id, drop_null_session_ids(orders))

        # Orders from earlier batches are still unmatched if their session has only just arrived.
        pending_orders = self._orders.lookup(
            new_sessions.select(SESSION_ID), before=batch_id
        )
        candidates = new_orders.unionByName(pending_orders)
        matching_sessions = self._sessions.lookup(
            candidates.select(SESSION_ID).distinct()
        )
        return MatchedBatch(new_sessions, join_sessions(candidates, matching_sessions))
