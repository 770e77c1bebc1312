SELECT years_months, utm_campaign, count(*) AS session_count, sum(bought)::BIGINT AS order_count,
       (2000000 * order_count + session_count) // (2 * session_count) / 10000 AS cvr
FROM $sessions_with_orders
WHERE utm_source = 'gsearch'
GROUP BY years_months, utm_campaign
