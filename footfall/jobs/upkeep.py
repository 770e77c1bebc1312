"""Maintenance jobs for the exports. They write new tables and never modify their input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from footfall.columns import (
    CAMPAIGN,
    CONTENT,
    CREATED_AT,
    DEVICE,
    SESSION_ID,
    SOURCE,
    URL,
)
from footfall.functions.base import total
from footfall.operators import retention, tags
from footfall.sources.clickstream import Clickstream
from footfall.sources.files import write_table
from footfall.sources.scratch import materialise, make_scratch_path, scratch_scope
from footfall.sources.tables import SESSIONS, VIEWS

RETENTION_DAYS = 365
MANUAL_TAG_COLUMNS = (SOURCE, CAMPAIGN, CONTENT, DEVICE)


def expire_old_views(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Retain one year of raw views and aggregate older sessions to daily page totals without IDs.

    Writes the ``kept`` dataset and the ``expired_totals`` table, and returns the retained and
    expired view counts per date and URL.
    """
    clickstream = Clickstream(spark, data)
    output = output or make_scratch_path(spark, "retention")
    clickstream.require_apart_from(f"{output}/kept")
    with scratch_scope(spark):
        retained, totals = retention.split_by_age(
            clickstream.views.select(VIEWS.columns), RETENTION_DAYS
        )
        retained = write_table(retained, f"{output}/kept/{VIEWS.name}.parquet")
        totals = write_table(totals, f"{output}/expired_totals")
    return (
        retained.select(
            to_date(CREATED_AT).alias("view_date"), URL, lit(1).alias("kept_views")
        )
        .unionByName(totals, allowMissingColumns=True)
        .groupBy("view_date", URL)
        .agg(*(total(name).alias(name) for name in ("kept_views", *totals.columns[2:])))
    )


def repair_campaign_tags(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Normalise the spelling of each session's source, campaign, ad and device tags.

    Writes the sessions to the ``repaired`` dataset and the corrections to the ``repairs`` table.
    Returns the corrections.
    """
    clickstream = Clickstream(spark, data)
    output = output or make_scratch_path(spark, "tags")
    clickstream.require_apart_from(f"{output}/repaired")
    with scratch_scope(spark):
        deduplicated = clickstream.sessions.select(SESSIONS.columns).dropDuplicates(
            [SESSION_ID]
        )
        sessions = materialise(deduplicated, "sessions")
        corrections = write_table(
            tags.build_tag_corrections(sessions, MANUAL_TAG_COLUMNS),
            f"{output}/repairs",
        )
        repaired = tags.apply_tag_corrections(sessions, corrections, MANUAL_TAG_COLUMNS)
        write_table(repaired, f"{output}/repaired/{SESSIONS.name}.parquet")
    return corrections
