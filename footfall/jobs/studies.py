"""Standard report suites: groups of reports that are published together."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, update_wrapper

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.parallel import run_once
from footfall.jobs.publish import Report, publish_reports
from footfall.operators.cohorts import filter_by_periods
from footfall.plans import bounce, channels, content, experiments, funnels, trends
from footfall.sources.clickstream import Clickstream
from footfall.sources.scratch import (
    cached,
    materialise,
    make_scratch_path,
    scratch_scope,
)
from footfall.sources.tables import EXPORTS, ORDERS, SESSIONS, VIEWS

PAGE_TESTS_AND_FUNNELS = (
    bounce.lander_bounce_rate,
    bounce.weekly_bounce_rate,
    funnels.funnel_clickthrough,
    experiments.billing_ab_test,
    funnels.short_funnel_counts,
    funnels.short_funnel_rates,
)

SITE_CONTENT = (
    content.top_pages,
    content.session_depth,
    content.landing_by_time,
    content.top_entry_pages,
    content.entry_bounce_rate,
)

CHANNEL_PORTFOLIO = (
    channels.ad_content_conversion,
    channels.weekly_source_sessions,
    channels.mobile_share,
    channels.device_source_cvr,
    channels.device_source_buyer_rate,
    channels.weekly_device_source_sessions,
    channels.traffic_sources,
    channels.channel_groups,
)

MONTHLY_TRENDS = (
    trends.monthly_gsearch_cvr,
    trends.monthly_campaign_cvr,
    trends.monthly_device_cvr,
    trends.monthly_source_cvr,
    trends.monthly_site_cvr,
)

BOARD_REVIEW = (
    *MONTHLY_TRENDS,
    experiments.lander_conversion,
    funnels.session_funnel_flags,
)

ALL_REPORTS = (
    *PAGE_TESTS_AND_FUNNELS,
    *SITE_CONTENT,
    *CHANNEL_PORTFOLIO,
    *BOARD_REVIEW,
)


def site_content_reports(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the site content reports: top pages, session depth, landing pages and bounce rates."""
    totals = {"count_total": ["pvc", "hit_count", "sessions"]}
    return publish_reports(spark, data, output, SITE_CONTENT, [SESSIONS, VIEWS], totals)


def channel_portfolio_reports(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the channel reports: ad conversion, weekly volumes, device mix and channel groups."""
    totals = {"session_total": ["sessions", "total_sessions", "web"]}
    return publish_reports(
        spark, data, output, CHANNEL_PORTFOLIO, [SESSIONS, ORDERS], totals
    )


def board_review_reports(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the board review: five monthly conversion trends and the landing page test."""
    totals = {
        "session_total": ["session_count", "sessions"],
        "order_total": ["order_count", "orders"],
    }
    with _with_shared_totals(Clickstream(spark, data), BOARD_REVIEW) as reports:
        return publish_reports(spark, data, output, reports, EXPORTS, totals)


def run_all_reports(
    spark: SparkSession, data: str, output: str | None = None, resume: bool = True
) -> DataFrame:
    """Write all 26 standard reports, resuming an interrupted run if the input is unchanged."""
    site = Clickstream(spark, data)
    # Allocate the path outside the scratch scope so the reports survive shared table cleanup.
    output = output or make_scratch_path(spark, "reports")
    with _with_shared_totals(site, ALL_REPORTS) as reports, scratch_scope(spark):
        reports = _with_shared_scans(site, reports)
        return publish_reports(spark, data, output, reports, EXPORTS, resume=resume)


@contextmanager
def _with_shared_totals(
    site: Clickstream, reports: Sequence[Report]
) -> Iterator[list[Report]]:
    """Yield the reports, binding the monthly trends to cached totals computed on first use."""
    with cached(trends.compute_monthly_totals(site)) as totals:
        yield [
            (
                update_wrapper(partial(report, totals=totals), report)
                if report in MONTHLY_TRENDS
                else report
            )
            for report in reports
        ]


def _with_shared_scans(site: Clickstream, reports: Sequence[Report]) -> list[Report]:
    """Return the reports, bound to shared intermediate tables where that avoids recomputation.

    Each table is materialized on first use, so a resumed run builds only those that it needs.
    Each holds either aggregates or rows from the fixed analysis periods.
    """
    spark, data = site.spark, site.location
    periods = (
        *channels.ANALYSIS_PERIODS,
        *funnels.STUDIED_PERIODS,
        content.ANALYSIS_MONTH,
    )

    def lazy_table(
        name: str, build_df: Callable[[], DataFrame]
    ) -> Callable[[], DataFrame]:
        return run_once(lambda: materialise(build_df(), name))

    sessions = lazy_table(
        "studied-sessions", lambda: filter_by_periods(site.sessions, periods)
    )
    paid_views = lazy_table("paid-views", lambda: bounce.get_paid_search_views(site))
    flagged = lazy_table(
        "flagged-sessions",
        lambda: funnels.build_flagged_sessions(site.views, sessions()),
    )
    short_funnel = lazy_table(
        "short-funnel",
        lambda: funnels.build_short_funnel_stages(
            spark, data, flagged=flagged()
        ).counts,
    )
    entry_totals = lazy_table(
        "entry-totals",
        lambda: content.compute_entry_page_totals(site.views, sessions()),
    )
    bid_totals = lazy_table(
        "bid-totals", lambda: channels.compute_bid_totals(spark, data, sessions())
    )
    sources = lazy_table("sources", lambda: channels.get_reviewed_sources(sessions()))
    loaders = {
        bounce.lander_bounce_rate: paid_views,
        bounce.weekly_bounce_rate: paid_views,
        experiments.lander_conversion: paid_views,
        funnels.funnel_clickthrough: flagged,
        funnels.session_funnel_flags: flagged,
        funnels.short_funnel_counts: short_funnel,
        funnels.short_funnel_rates: short_funnel,
        content.top_entry_pages: entry_totals,
        content.entry_bounce_rate: entry_totals,
        channels.weekly_source_sessions: sessions,
        channels.weekly_device_source_sessions: sessions,
        channels.mobile_share: sessions,
        channels.device_source_cvr: bid_totals,
        channels.device_source_buyer_rate: bid_totals,
        channels.traffic_sources: sources,
        channels.channel_groups: sources,
    }

    def bind_shared_table(report: Report) -> Report:
        return update_wrapper(
            lambda spark, data: report(spark, data, loaders[report]()), report
        )

    return [
        bind_shared_table(report) if report in loaders else report for report in reports
    ]
