SELECT 'monthly_gsearch_cvr' AS report, count(*) AS row_count,
       coalesce(sum(session_count), 0)::BIGINT AS session_total,
       coalesce(sum(order_count), 0)::BIGINT AS order_total
FROM $monthly_gsearch_cvr
UNION ALL SELECT 'monthly_campaign_cvr', count(*),
       coalesce(sum(session_count), 0)::BIGINT, coalesce(sum(order_count), 0)::BIGINT
FROM $monthly_campaign_cvr
UNION ALL SELECT 'monthly_device_cvr', count(*),
       coalesce(sum(session_count), 0)::BIGINT, coalesce(sum(order_count), 0)::BIGINT
FROM $monthly_device_cvr
UNION ALL SELECT 'monthly_source_cvr', count(*),
       coalesce(sum(session_count), 0)::BIGINT, coalesce(sum(order_count), 0)::BIGINT
FROM $monthly_source_cvr
UNION ALL SELECT 'monthly_site_cvr', count(*),
       coalesce(sum(session_count), 0)::BIGINT, coalesce(sum(order_count), 0)::BIGINT
FROM $monthly_site_cvr
UNION ALL SELECT 'lander_conversion', count(*),
       coalesce(sum(sessions), 0)::BIGINT, coalesce(sum(orders), 0)::BIGINT
FROM $lander_conversion
UNION ALL SELECT 'session_funnel_flags', count(*), NULL, NULL FROM $session_funnel_flags
