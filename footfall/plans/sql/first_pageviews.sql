SELECT website_session_id, min(website_pageview_id) AS min_pageview_id,
       date_trunc('week', min(created_at))::DATE AS week_start
FROM $paid_search_views
WHERE created_at BETWEEN TIMESTAMP '2012-06-01' AND TIMESTAMP '2012-08-31'
GROUP BY website_session_id
