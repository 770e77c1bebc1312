"""Each session's landing page, depth and time span, updated incrementally as page views arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by

from footfall.columns import CREATED_AT, SESSION_ID, URL, VIEW_ID
from footfall.operators.cohorts import drop_null_session_ids
from footfall.sources.stored import AppendTable, UpsertTable
from footfall.sources.tables import VIEWS

_SCHEMA = (
    "website_session_id bigint, min_pageview_id bigint, landing_page string, page_count bigint, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz"
)


class SessionSummaries:
    """Per-session summaries. Processed views are stored separately to prevent double counting."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._views = AppendTable(spark, f"{path}/seen", VIEWS.ddl(), [VIEW_ID])
        self._summaries = UpsertTable(spark, f"{path}/result", _SCHEMA, [SESSION_ID])

    def merge(self, views: DataFrame) -> None:
        """Upsert the summary of each session that has new page views in this batch."""
        # The result is written last, so a retry after a failure reuses this ID and redoes the batch.
        batch_id = self._summaries.next_batch()
        new_views = self._views.append_unseen(batch_id, drop_null_session_ids(views))
        existing = self._summaries.lookup(new_views.select(SESSION_ID).distinct())
        increments = new_views.select(
            SESSION_ID, VIEW_ID, URL, lit(1), CREATED_AT, CREATED_AT
        )
        merged = (
            existing.union(increments)
            .groupBy(SESSION_ID)
            .agg(
                F.min("min_pageview_id").alias("min_pageview_id"),
                min_by("landing_page", "min_pageview_id").alias("landing_page"),
                F.sum("page_count").alias("page_count"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        )
        self._summaries.upsert(batch_id, merged)

    def result(self) -> DataFrame:
        return self._summaries.read()
