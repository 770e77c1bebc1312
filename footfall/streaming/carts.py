"""Streaming detection of abandoned carts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    explode,
    isnotnull,
    isnull,
    to_date,
)

from footfall.columns import CREATED_AT, ORDER_ID, SESSION_ID, VIEW_ID
from footfall.operators.carts import daily_carts, cart_window_end
from footfall.operators.cohorts import drop_null_session_ids
from footfall.sources.scratch import materialise, scratch_scope
from footfall.sources.stored import AppendTable, UpsertTable
from footfall.sources.tables import ORDERS, VIEWS
from footfall.streaming.base import StreamJob

_KEY = [SESSION_ID, "day"]


class AbandonedCarts(StreamJob):
    """Track carts with no order within 24 hours. Late orders or views retract or update entries.

    Each batch recomputes only the (session, day) keys it can affect. A cart is stored immediately
    and marked ``due`` once the maximum pageview event time passes the end of its 24-hour window.
    """

    inputs = (VIEWS, ORDERS)

    def __init__(self, spark: SparkSession, folder: str, cart_url: str) -> None:
        super().__init__(spark, folder)
        self._cart_url = cart_url
        self._views, self._orders = (
            AppendTable(
                spark, f"{folder}/{table.name}", f"{table.ddl()}, day date", [table.key]
            )
            for table in self.inputs
        )
        self._clock = AppendTable(
            spark, f"{folder}/clock", "latest timestamp_ntz", ["latest"]
        )
        self._carts = UpsertTable(
            spark,
            f"{folder}/result",
            "website_pageview_id bigint, website_session_id bigint, day date, "
            "cart_time timestamp_ntz, last_page string, due boolean",
            key=_KEY,
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = drop_null_session_ids(batch_df).withColumn(
            "day", to_date(CREATED_AT)
        )
        views = self._views.append_unseen(batch_id, batch_df.filter(isnull(ORDER_ID)))
        orders = self._orders.append_unseen(
            batch_id, batch_df.filter(isnotnull(ORDER_ID))
        )
        self._clock.append(batch_id, views.agg(F.max(CREATED_AT).alias("latest")))
        with scratch_scope(self.spark):
            batch_keys = materialise(
                views.select(_KEY).union(orders.select(_KEY)).distinct(), "days"
            )
            affected_keys = _expand_day_range(batch_keys, -1, 0)
            days = _expand_day_range(
                batch_keys.select("day").distinct(), -1, 1
            ).distinct()
            days = broadcast(materialise(days, "days"))
            history = [
                table.lookup(days, batch_id + 1)
                for table in (self._views, self._orders)
            ]
            recomputed_carts = daily_carts(
                *history, self._cart_url, among=affected_keys
            )

            is_due = cart_window_end() < self._latest(before=batch_id + 1)
            newly_due_carts = self._waiting(batch_id, apart_from=affected_keys).filter(
                is_due
            )
            changes = recomputed_carts.unionByName(
                newly_due_carts, allowMissingColumns=True
            ).withColumn("due", is_due)
            self._carts.upsert(batch_id, changes, delete_if=~col("abandoned"))

    def result(self) -> DataFrame:
        return (
            self._carts.read()
            .filter("due")
            .select(VIEW_ID, SESSION_ID, "cart_time", "last_page")
        )

    def _latest(self, before: int) -> Column:
        return self._clock.read(before).agg(F.max("latest")).scalar()

    def _waiting(self, batch_id: int, apart_from: DataFrame) -> DataFrame:
        """Return the carts not yet due before this batch, excluding the keys in ``apart_from``.

        These carts can only fall on the latest event date seen by then or on the day before.
        """
        latest_day = self._clock.read(before=batch_id).agg(
            to_date(F.max("latest")).alias("day")
        )
        days = broadcast(_expand_day_range(latest_day, -1, 0))
        pending_carts = self._carts.lookup(days, before=batch_id).filter(~col("due"))
        return pending_carts.join(
            apart_from.join(days, "day", "left_semi"), _KEY, "left_anti"
        )


def _expand_day_range(keys: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
    days = array(
        *(date_add("day", offset) for offset in range(start_offset, end_offset + 1))
    )
    return keys.withColumn("day", explode(days))
