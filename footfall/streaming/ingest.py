"""Streaming ingestion of pageviews into a deduplicated, append-only table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_date

from footfall.columns import CREATED_AT, SESSION_ID, VIEW_ID
from footfall.sources.stored import AppendTable
from footfall.sources.tables import VIEWS
from footfall.streaming.base import StreamJob


class PageviewIngest(StreamJob):
    """Ingest each pageview exactly once, without transformation."""

    inputs = (VIEWS,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._views = AppendTable(spark, f"{folder}/result", VIEWS.ddl(), [VIEW_ID])

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._views.append_unseen(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._views.read()

    def daily_summary(self) -> DataFrame:
        """Return daily row counts, session counts and ID ranges for source reconciliation."""
        return (
            self.result()
            .groupBy(to_date(CREATED_AT).alias("view_date"))
            .agg(
                count("*").alias("view_count"),
                count_distinct(SESSION_ID).alias("sessions"),
                F.min(VIEW_ID).alias("min_pageview_id"),
                F.max(VIEW_ID).alias("max_pageview_id"),
            )
        )
