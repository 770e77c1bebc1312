SELECT website_session_id, created_at AS landing_time, pageview_url AS landing_page
FROM views
WHERE website_session_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY website_session_id ORDER BY created_at) = 1
