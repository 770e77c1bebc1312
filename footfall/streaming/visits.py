"""Streaming sessionisation of pageviews into visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from footfall.columns import CREATED_AT, SESSION_ID, VIEW_ID
from footfall.operators.cohorts import drop_null_session_ids
from footfall.operators.navigation import IDLE_SECONDS
from footfall.operators.visits import merge_visits, build_visit_fragments
from footfall.sources.scratch import cached
from footfall.sources.stored import AppendTable, UpsertTable
from footfall.sources.tables import VIEWS
from footfall.streaming.base import StreamJob


class LiveVisits(StreamJob):
    """Split sessions into visits at inactivity gaps. Late views can extend or merge visits.

    Spark's session windows would either drop late views or re-emit all visits with every batch.
    Here each batch writes only the visits that it inserts, updates or merges.
    """

    inputs = (VIEWS,)

    def __init__(
        self, spark: SparkSession, folder: str, idle_seconds: int = IDLE_SECONDS
    ) -> None:
        super().__init__(spark, folder)
        self._idle_seconds = idle_seconds
        dedup_schema = VIEWS.ddl(VIEW_ID, SESSION_ID, CREATED_AT)
        self._seen = AppendTable(spark, f"{folder}/seen", dedup_schema, [VIEW_ID])
        self._visits = UpsertTable(
            spark,
            f"{folder}/result",
            "website_session_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, "
            "page_count bigint",
            key=[SESSION_ID, "visit_start"],
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_views = self._seen.append_unseen(batch_id, drop_null_session_ids(batch_df))
        fragments = build_visit_fragments(new_views, self._idle_seconds)
        affected_sessions = new_views.select(SESSION_ID).distinct()
        with cached(
            self._visits.lookup(affected_sessions, before=batch_id)
        ) as old_visits:
            old_counts = old_visits.drop("visit_end").withColumnRenamed(
                "page_count", "old_count"
            )
            changes = (
                merge_visits(old_visits.unionByName(fragments), self._idle_seconds)
                .join(old_counts, self._visits.key, "full")
                .filter(~col("page_count").eqNullSafe(col("old_count")))
            )
            self._visits.upsert(batch_id, changes, delete_if=isnull("page_count"))

    def result(self) -> DataFrame:
        return self._visits.read()
