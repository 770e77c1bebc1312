"""Streaming attribution of orders to ads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from footfall.columns import CREATED_AT, ORDER_ID
from footfall.functions.calendar import whole_seconds_between
from footfall.incremental.matching import OrderMatcher
from footfall.sources.stored import AppendTable
from footfall.sources.tables import ORDERS, SESSIONS
from footfall.streaming.base import StreamJob


class OrderAttribution(StreamJob):
    """Enrich each order with its session's source, campaign and ad once both have arrived."""

    inputs = (SESSIONS, ORDERS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._matcher = OrderMatcher(spark, f"{folder}/seen")
        self._credited = AppendTable(
            spark,
            f"{folder}/result",
            "order_id bigint, website_session_id bigint, price_cents bigint, "
            "utm_source string, utm_campaign string, utm_content string, seconds_to_order bigint",
            key=[ORDER_ID],
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_order = isnotnull(ORDER_ID)
        match_result = self._matcher.apply(
            batch_id, batch_df.filter(~is_order), batch_df.filter(is_order)
        )
        seconds_to_order = whole_seconds_between("session_start", CREATED_AT)
        self._credited.append(
            batch_id,
            match_result.matched_orders.withColumn(
                "seconds_to_order", seconds_to_order
            ),
        )

    def result(self) -> DataFrame:
        return self._credited.read()
