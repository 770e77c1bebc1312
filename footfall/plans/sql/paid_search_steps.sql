-- The checkout steps met by each paid search session that has a view.
SELECT website_session_id, session_start, list(coalesce(step_no, 0)) AS met
FROM $paid_search_views LEFT JOIN $checkout_steps USING (pageview_url)
GROUP BY ALL
