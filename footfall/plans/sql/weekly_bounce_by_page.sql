SELECT week_start, pageview_url AS landing_page,
       count(*) AS total_sessions, count(*) FILTER (pvc = 1) AS bounced_sessions,
       (20000 * bounced_sessions + total_sessions) // (2 * total_sessions) / 100
           AS bounce_rate_percent
FROM $first_pageviews
JOIN $session_depth USING (website_session_id)
JOIN views ON website_pageview_id = min_pageview_id
WHERE pageview_url IN ('/home', '/lander-1')
GROUP BY week_start, pageview_url
