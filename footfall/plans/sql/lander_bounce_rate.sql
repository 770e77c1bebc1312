SELECT landing_page, count(*) AS total_sessions, count(*) FILTER (pvc = 1) AS bounced_sessions,
       (20000 * bounced_sessions + total_sessions) // (2 * total_sessions) / 100
           AS bounce_rate_percent
FROM $session_landing_pages JOIN $session_depth USING (website_session_id)
GROUP BY landing_page
