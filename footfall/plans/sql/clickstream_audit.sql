WITH unclear AS (
    SELECT website_session_id
    FROM $all_landings JOIN views USING (website_session_id)
    WHERE website_pageview_id <> landing_id AND created_at <= landing_time
), s AS (SELECT * FROM $sessions_with_orders LEFT JOIN $session_depth USING (website_session_id))
SELECT 'no_view' AS check_name, count(*) AS checked, count(*) FILTER (pvc IS NULL) AS failed FROM s
UNION ALL
SELECT 'several_orders', count(*), count(*) FILTER (bought > 1) FROM s
UNION ALL
SELECT 'odd_device', count(*), count(*) - count(*) FILTER (device_type IN ('mobile', 'desktop'))
FROM s
UNION ALL
SELECT 'half_tagged', count(*), count(*) FILTER (list_count([utm_source, utm_campaign]) = 1) FROM s
UNION ALL
SELECT 'landing_unclear', count(*), count(*) FILTER (website_session_id IN (FROM unclear)) FROM s
UNION ALL
SELECT 'view_before_session', count(*), count(*) FILTER (v.created_at < s.created_at)
FROM views v JOIN s USING (website_session_id)
UNION ALL
SELECT 'order_before_session', count(*), count(*) FILTER (p.created_at < s.created_at)
FROM purchases p JOIN s USING (website_session_id)
