SELECT website_session_id, landing_id AS min_pageview_id, landing_page, depth AS page_count,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM $all_landings JOIN views USING (website_session_id)
GROUP BY ALL
