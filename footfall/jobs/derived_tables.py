"""Tables derived from the exports for downstream analysis."""

from pyspark.sql import DataFrame, SparkSession

from footfall.columns import SESSION_ID
from footfall.jobs.parallel import run_concurrently
from footfall.operators import sessions, sketches
from footfall.operators.conversion import with_orders
from footfall.operators.skew import join_sessions
from footfall.operators.traffic import session_depth
from footfall.plans import shop
from footfall.sources.clickstream import Clickstream
from footfall.sources.files import write_table
from footfall.sources.scratch import make_scratch_path
from footfall.sources.tables import EXPORTS, ORDERS, SESSIONS, VIEWS, Table


def session_facts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write each session's source, pages, funnel progress and orders as one wide table."""
    site = Clickstream(spark, data)
    site.require(*EXPORTS)
    facts = sessions.session_facts(
        site.sessions, site.views, site.orders, shop.CHECKOUT
    )
    return write_table(
        facts, f"{output or make_scratch_path(spark, 'facts')}/session_facts"
    )


def approx_page_reach(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate monthly and overall sessions per URL."""
    site = Clickstream(spark, data)
    site.require(VIEWS)
    path = f"{output or make_scratch_path(spark, 'reach')}/daily_reach"
    return sketches.estimate_page_reach(
        write_table(sketches.build_daily_reach_sketches(site.views), path)
    )


def sample_sessions(
    spark: SparkSession, data: str, output: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Write a deterministic sample of complete sessions as a dataset for exploratory analysis.

    Returns the ``page_count`` and ``order_count`` of each sampled session.
    """
    site = Clickstream(spark, data)
    site.require(*EXPORTS)
    output = f"{output or make_scratch_path(spark, 'sample')}/sample"
    site.require_apart_from(output)
    site.copy_settings(output)

    def read_sample(table: Table) -> DataFrame:
        return (
            site.read(table)
            .select(table.columns)
            .filter(sessions.is_in_sample(fraction))
        )

    sampled = write_table(
        read_sample(SESSIONS).distinct(), f"{output}/{SESSIONS.name}.parquet"
    )

    def write_sampled_rows(table: Table) -> DataFrame:
        df = join_sessions(read_sample(table), sampled.select(SESSION_ID), "left_semi")
        return write_table(
            df.select(table.columns).distinct(), f"{output}/{table.name}.parquet"
        )

    views, orders = run_concurrently(spark, write_sampled_rows, [VIEWS, ORDERS])
    depths = sampled.join(session_depth(views), SESSION_ID, "left").fillna(
        {"page_count": 0}
    )
    return with_orders(depths, orders).select(SESSION_ID, "page_count", "order_count")
