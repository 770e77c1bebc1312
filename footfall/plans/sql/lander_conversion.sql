SELECT landing_page, count(*) AS sessions, sum(bought)::BIGINT AS orders,
       (20000 * sum(bought) + count(*)) // (2 * count(*)) / 100 AS cvr_percent
FROM $lander_test_landings JOIN $sessions_with_orders USING (website_session_id)
GROUP BY landing_page
