WITH furthest AS (
    SELECT website_session_id,
           max(if(pageview_url = '/billing-2', 5, coalesce(step_no, 0))) AS furthest_step
    FROM views LEFT JOIN $checkout_steps USING (pageview_url)
    GROUP BY website_session_id
), counts AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, device_type, furthest_step,
           count(*) AS n
    FROM sessions JOIN furthest USING (website_session_id)
    GROUP BY ALL
)
SELECT week_start, device_type, furthest_step, n AS sessions,
       (20000 * n + total) // (2 * total) / 100 AS share_percent
FROM (SELECT *, sum(n) OVER (PARTITION BY week_start, device_type) AS total FROM counts)
