SELECT min(created_at)::DATE AS week_start_date, count(*) AS total_sessions,
       count(*) FILTER ((utm_source, device_type) = ('gsearch', 'mobile')) AS gm_session,
       count(*) FILTER ((utm_source, device_type) = ('bsearch', 'mobile')) AS bm_session,
       count(*) FILTER ((utm_source, device_type) = ('bsearch', 'desktop')) AS bd_session,
       count(*) FILTER ((utm_source, device_type) = ('gsearch', 'desktop')) AS gd_session
FROM sessions
WHERE utm_campaign = 'nonbrand' AND created_at < TIMESTAMP '2012-11-04'
GROUP BY date_trunc('week', created_at + INTERVAL 1 DAY)
