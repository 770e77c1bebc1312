"""Streaming session and pageview counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    date_sub,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    to_date,
)

from footfall.columns import (
    CAMPAIGN,
    CREATED_AT,
    DEVICE,
    SESSION_ID,
    SOURCE,
    URL,
    VIEW_ID,
)
from footfall.functions.base import indicator
from footfall.functions.calendar import truncate_to_hour
from footfall.operators.ranking import get_top_n_per_group
from footfall.sources.stored import AppendTable, TotalsTable, UpsertTable
from footfall.sources.tables import SESSIONS, VIEWS
from footfall.streaming.base import StreamJob


class SourceTraffic(StreamJob):
    """Count sessions per hour, source and campaign, in total and for each given device type."""

    inputs = (SESSIONS,)

    def __init__(
        self, spark: SparkSession, folder: str, devices: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        self._counts = {"sessions": lit(1)} | {
            f"{device}_sessions": indicator(col(DEVICE) == device) for device in devices
        }
        dedup_schema = SESSIONS.ddl(SESSION_ID, CREATED_AT, SOURCE, CAMPAIGN, DEVICE)
        self._seen = AppendTable(spark, f"{folder}/seen", dedup_schema, [SESSION_ID])
        self._hours = TotalsTable(
            spark,
            f"{folder}/result",
            "hour_start timestamp_ntz, utm_source string, utm_campaign string, "
            + ", ".join(f"{name} bigint" for name in self._counts),
            key=["hour_start", SOURCE, CAMPAIGN],
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_sessions = self._seen.append_unseen(batch_id, batch_df)
        deltas = new_sessions.withColumns(
            {"hour_start": truncate_to_hour(CREATED_AT), **self._counts}
        )
        self._hours.add(batch_id, deltas.select(self._hours.columns))

    def result(self) -> DataFrame:
        return self._hours.read()


class TopPages(StreamJob):
    """Rank the most viewed URLs in sliding windows of ``days`` days, with a one-day slide."""

    inputs = (VIEWS,)

    def __init__(self, spark: SparkSession, folder: str, days: int, limit: int) -> None:
        super().__init__(spark, folder)
        self._days = days
        self._limit = limit
        dedup_schema = VIEWS.ddl(VIEW_ID, CREATED_AT, URL)
        self._seen = AppendTable(spark, f"{folder}/seen", dedup_schema, [VIEW_ID])
        self._daily = TotalsTable(
            spark,
            f"{folder}/daily",
            "view_date date, pageview_url string, view_count bigint",
            key=["view_date", URL],
        )
        self._leaders = UpsertTable(
            spark,
            f"{folder}/result",
            "period_start date, rank_no int, pageview_url string, view_count bigint",
            key=["period_start", "rank_no"],
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the daily counts, then re-rank the windows that contain a changed day."""
        new_views = self._seen.append_unseen(batch_id, batch_df.filter(isnotnull(URL)))
        deltas = new_views.select(to_date(CREATED_AT), URL, lit(1)).toDF(
            *self._daily.columns
        )
        changed_days = self._daily.add(batch_id, deltas).select("view_date").distinct()

        period_starts = sequence(date_sub("view_date", self._days - 1), "view_date")
        periods = changed_days.select(
            explode(period_starts).alias("period_start")
        ).distinct()
        days = sequence("period_start", date_add("period_start", self._days - 1))
        # Safe to broadcast, as the date range bounds its size. A shuffle by date would be skewed
        # by high-traffic days.
        period_days = broadcast(periods.withColumn("view_date", explode(days)))
        counts = (
            self._daily.lookup(period_days.select("view_date"))
            .join(period_days, "view_date")
            .groupBy("period_start", URL)
            .agg(F.sum("view_count").alias("view_count"))
        )
        # URLs are never removed from a window, so the upsert overwrites all of its previous ranks.
        top_pages = get_top_n_per_group(
            counts, ["period_start"], [desc("view_count"), URL], self._limit
        )
        self._leaders.upsert(batch_id, top_pages)

    def result(self) -> DataFrame:
        return self._leaders.read()
