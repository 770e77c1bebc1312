SELECT 'ad_content_conversion' AS report, count(*) AS row_count,
       coalesce(sum(sessions), 0)::BIGINT AS session_total
FROM $ad_content_conversion
UNION ALL SELECT 'weekly_source_sessions', count(*), coalesce(sum(total_sessions), 0)::BIGINT
FROM $weekly_source_sessions
UNION ALL SELECT 'mobile_share', count(*), coalesce(sum(web), 0)::BIGINT FROM $mobile_share
UNION ALL SELECT 'device_source_cvr', count(*), coalesce(sum(sessions), 0)::BIGINT
FROM $device_source_cvr
UNION ALL SELECT 'device_source_buyer_rate', count(*), coalesce(sum(sessions), 0)::BIGINT
FROM $device_source_buyer_rate
UNION ALL SELECT 'weekly_device_source_sessions', count(*), coalesce(sum(total_sessions), 0)::BIGINT
FROM $weekly_device_source_sessions
UNION ALL SELECT 'traffic_sources', count(*), NULL FROM $traffic_sources
UNION ALL SELECT 'channel_groups', count(*), NULL FROM $channel_groups
