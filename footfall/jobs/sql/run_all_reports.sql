SELECT 'lander_bounce_rate' AS report, count(*) AS row_count FROM $lander_bounce_rate
UNION ALL SELECT 'weekly_bounce_rate', count(*) FROM $weekly_bounce_rate
UNION ALL SELECT 'funnel_clickthrough', count(*) FROM $funnel_clickthrough
UNION ALL SELECT 'billing_ab_test', count(*) FROM $billing_ab_test
UNION ALL SELECT 'short_funnel_counts', count(*) FROM $short_funnel_counts
UNION ALL SELECT 'short_funnel_rates', count(*) FROM $short_funnel_rates
UNION ALL SELECT 'top_pages', count(*) FROM $top_pages
UNION ALL SELECT 'session_depth', count(*) FROM $session_depth
UNION ALL SELECT 'landing_by_time', count(*) FROM $landing_by_time
UNION ALL SELECT 'top_entry_pages', count(*) FROM $top_entry_pages
UNION ALL SELECT 'entry_bounce_rate', count(*) FROM $entry_bounce_rate
UNION ALL SELECT 'ad_content_conversion', count(*) FROM $ad_content_conversion
UNION ALL SELECT 'weekly_source_sessions', count(*) FROM $weekly_source_sessions
UNION ALL SELECT 'mobile_share', count(*) FROM $mobile_share
UNION ALL SELECT 'device_source_cvr', count(*) FROM $device_source_cvr
UNION ALL SELECT 'device_source_buyer_rate', count(*) FROM $device_source_buyer_rate
UNION ALL SELECT 'weekly_device_source_sessions', count(*) FROM $weekly_device_source_sessions
UNION ALL SELECT 'traffic_sources', count(*) FROM $traffic_sources
UNION ALL SELECT 'channel_groups', count(*) FROM $channel_groups
UNION ALL SELECT 'monthly_gsearch_cvr', count(*) FROM $monthly_gsearch_cvr
UNION ALL SELECT 'monthly_campaign_cvr', count(*) FROM $monthly_campaign_cvr
UNION ALL SELECT 'monthly_device_cvr', count(*) FROM $monthly_device_cvr
UNION ALL SELECT 'monthly_source_cvr', count(*) FROM $monthly_source_cvr
UNION ALL SELECT 'monthly_site_cvr', count(*) FROM $monthly_site_cvr
UNION ALL SELECT 'lander_conversion', count(*) FROM $lander_conversion
UNION ALL SELECT 'session_funnel_flags', count(*) FROM $session_funnel_flags
