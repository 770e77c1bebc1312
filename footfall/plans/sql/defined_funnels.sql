WITH counts AS (
    SELECT funnel_name, step_no, count(DISTINCT website_session_id) AS r
    FROM funnel_steps LEFT JOIN views USING (pageview_url)
    GROUP BY ALL
), based AS (
    SELECT *, coalesce(lag(r) OVER (PARTITION BY funnel_name ORDER BY step_no),
                       (SELECT count(DISTINCT website_session_id) FROM views)) AS base
    FROM counts
)
SELECT funnel_name, step_no, base AS base_sessions, r AS reached_sessions,
       (20000 * r + base) // nullif(2 * base, 0) / 100 AS step_rate_percent
FROM based
