"""Registry of the reports, jobs and streams that can be run by name."""

from collections.abc import Callable

from footfall.jobs import derived_tables, load, studies, upkeep
from footfall.plans import (
    bounce,
    channels,
    content,
    estimates,
    experiments,
    funnels,
    live,
    navigation,
    predictions,
    quality,
    trends,
)


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


REPORTS = _index_by_name(
    *studies.ALL_REPORTS,
    bounce.first_pageviews,
    bounce.session_landing_pages,
    bounce.bounced_sessions,
    bounce.weekly_bounce_by_page,
    content.landing_scorecard,
    content.site_search_terms,
    funnels.funnel_counts,
    funnels.funnel_by_landing_page,
    funnels.weekly_funnel_dropoff,
    funnels.funnel_step_times,
    funnels.defined_funnels,
    funnels.ordered_funnels,
    funnels.frequent_page_sequences,
    channels.session_channels,
    channels.referrer_hosts,
    channels.monthly_channel_mix,
    channels.ad_bid_factors,
    trends.conversion_cube,
    trends.rolling_conversion,
    trends.traffic_anomalies,
    trends.conversion_change_causes,
    trends.order_delays,
    trends.conversion_shifts,
    trends.concurrent_sessions,
    experiments.billing_exposures,
    experiments.billing_revenue_lift,
    experiments.lander_test_revenue,
    experiments.lander_lift_interval,
    experiments.lander_uplift,
    experiments.lander_uplift_holdout,
    experiments.page_test_readout,
    experiments.page_test_progress,
    navigation.page_transitions,
    navigation.page_exits_and_dwell,
    navigation.session_visits,
    navigation.top_paths,
    navigation.page_value,
    navigation.page_order_chance,
    navigation.page_removal_effect,
    navigation.page_importance,
    navigation.related_pages,
    quality.clickstream_audit,
    quality.order_tracking_gaps,
    quality.crawler_sessions,
    quality.crawler_impact,
    quality.misspelt_checkout_steps,
    estimates.approx_monthly_funnel,
    estimates.approx_session_quantiles,
    estimates.approx_heavy_pages,
    predictions.order_propensity,
    predictions.cart_abandonment_risk,
    predictions.bounce_drivers,
    predictions.session_segments,
    predictions.traffic_forecast,
)

JOBS = _index_by_name(
    studies.run_all_reports,
    studies.site_content_reports,
    studies.channel_portfolio_reports,
    studies.board_review_reports,
    load.load_clickstream,
    derived_tables.session_facts,
    derived_tables.approx_page_reach,
    derived_tables.sample_sessions,
    upkeep.expire_old_views,
    upkeep.repair_campaign_tags,
)

STREAMS = _index_by_name(
    live.pageview_ingest,
    live.source_traffic,
    live.weekly_top_pages,
    live.entry_bounce,
    live.paid_search_funnel,
    live.order_attribution,
    live.page_test_scoreboard,
    live.visits,
    live.abandoned_carts,
)
