"""Daily sessions, orders and revenue per source, updated for late-arriving orders and sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, to_date, when

from footfall.columns import PRICE, SOURCE
from footfall.incremental.matching import OrderMatcher
from footfall.sources.stored import TotalsTable

_KEY = ["session_date", SOURCE]
_METRICS = ["sessions", "order_count", "revenue_cents"]
_SCHEMA = (
    "session_date date, utm_source string, "
    "sessions bigint, order_count bigint, revenue_cents bigint"
)


class DailyConversion:
    """Daily totals that attribute each order to its session's date once both have arrived."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._matcher = OrderMatcher(spark, f"{path}/seen")
        self._days = TotalsTable(spark, f"{path}/result", _SCHEMA, _KEY)

    def refresh(self, sessions: DataFrame, orders: DataFrame) -> None:
        """Apply a batch of sessions and orders, writing only the affected dates."""
        # The result is written last, so a retry after a failure reuses this ID and redoes the batch.
        batch_id = self._days.next_batch()
        matched_batch = self._matcher.apply(batch_id, sessions, orders)
        key = [to_date("session_start"), SOURCE]
        zero, one = lit(0), lit(1)
        new_sessions = matched_batch.sessions.select(*key, one, zero, zero)
        new_orders = matched_batch.matched_orders.select(
            *key, zero, one, coalesce(PRICE, zero)
        )
        columns = [*_KEY, *_METRICS]
        self._days.add(
            batch_id, new_sessions.toDF(*columns).union(new_orders.toDF(*columns))
        )

    def result(self) -> DataFrame:
        """Return the table, with ``row_status`` showing how the last refresh affected each row."""
        key = struct(*_KEY)
        metrics = struct(*_METRICS)
        previous = self._days.read(before=self._days.next_batch() - 1)
        previous = previous.select(
            key.alias("earlier_key"), metrics.alias("earlier_figures")
        )
        status = (
            when(isnull("earlier_key"), "inserted")
            .when(metrics == col("earlier_figures"), "unchanged")
            .otherwise("updated")
        )
        return (
            self._days.read()
            .join(previous, key == col("earlier_key"), "left")
            .select(*_KEY, *_METRICS, status.alias("row_status"))
        )
