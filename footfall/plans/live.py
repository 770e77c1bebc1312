"""Streaming job factories. Each takes the dataset with its static tables and the job directory."""

from footfall.operators.cohorts import session_cohort
from footfall.plans import shop
from footfall.sources.clickstream import Clickstream
from footfall.streaming.attribution import OrderAttribution
from footfall.streaming.carts import AbandonedCarts
from footfall.streaming.ingest import PageviewIngest
from footfall.streaming.session_totals import (
    DailyFunnel,
    EntryBounce,
    PageTestScoreboard,
)
from footfall.streaming.traffic import SourceTraffic, TopPages
from footfall.streaming.visits import LiveVisits


def pageview_ingest(site: Clickstream, folder: str) -> PageviewIngest:
    """Build a job that appends each incoming page view to a cleaned table exactly once."""
    return PageviewIngest(site.spark, folder)


def source_traffic(site: Clickstream, folder: str) -> SourceTraffic:
    """Build a job that counts hourly sessions by source and campaign, split by device."""
    return SourceTraffic(site.spark, folder, devices=[shop.MOBILE, shop.DESKTOP])


def weekly_top_pages(site: Clickstream, folder: str) -> TopPages:
    """Build a job that ranks the ten most viewed URLs in the seven-day window from each date."""
    return TopPages(site.spark, folder, days=7, limit=10)


def entry_bounce(site: Clickstream, folder: str) -> EntryBounce:
    """Build a job that updates daily bounce rates by landing page as later views arrive."""
    return EntryBounce(site.spark, folder)


def paid_search_funnel(site: Clickstream, folder: str) -> DailyFunnel:
    """Build a job that computes the daily six-step checkout funnel for paid search sessions."""
    paid_sessions = session_cohort(site.sessions, **shop.PAID_SEARCH)
    return DailyFunnel(site.spark, folder, paid_sessions, shop.CHECKOUT)


def order_attribution(site: Clickstream, folder: str) -> OrderAttribution:
    """Build a job that attributes orders to their session's source and ad, in any arrival order."""
    return OrderAttribution(site.spark, folder)


def page_test_scoreboard(site: Clickstream, folder: str) -> PageTestScoreboard:
    """Build a job that tracks sessions and conversion rate per configured page test variant."""
    return PageTestScoreboard(site.spark, folder, site.page_tests)


def visits(site: Clickstream, folder: str) -> LiveVisits:
    """Build a job that splits sessions into visits at inactivity gaps of over 30 minutes."""
    return LiveVisits(site.spark, folder)


def abandoned_carts(site: Clickstream, folder: str) -> AbandonedCarts:
    """Build a job that flags carts with no order after a day. A late order retracts the flag."""
    return AbandonedCarts(site.spark, folder, shop.CART)
