-- The first view of every session, and the session's number of views.
SELECT website_session_id, pageview_url AS landing_page, created_at AS landing_time,
       website_pageview_id AS landing_id, count(*) OVER (PARTITION BY website_session_id) AS depth
FROM views
WHERE website_session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) = 1
