SELECT count(DISTINCT website_session_id) AS sessions,
       count(DISTINCT website_session_id) FILTER (step_no = 1) AS to_products,
       count(DISTINCT website_session_id) FILTER (step_no = 2) AS to_mrfuzzy,
       count(DISTINCT website_session_id) FILTER (step_no = 3) AS to_cart
FROM sessions s
JOIN views USING (website_session_id)
LEFT JOIN $checkout_steps USING (pageview_url)
WHERE s.created_at BETWEEN TIMESTAMP '2014-01-01' AND TIMESTAMP '2014-02-01'
  AND (step_no <= 3 OR pageview_url = '/lander-2')
