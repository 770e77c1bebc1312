-- The first view of each paid search session within the landing page test.
SELECT website_session_id, pageview_url AS landing_page
FROM $paid_search_views
WHERE created_at BETWEEN TIMESTAMP '2012-06-19' AND TIMESTAMP '2012-07-28'
QUALIFY row_number() OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) = 1
