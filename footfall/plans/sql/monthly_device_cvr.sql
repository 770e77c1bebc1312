SELECT years_months, device_type, count(*) AS session_count, sum(bought)::BIGINT AS order_count,
       (20000 * order_count + session_count) // (2 * session_count) / 100 AS cvr_percent
FROM $sessions_with_orders
WHERE (utm_source, utm_campaign) = ('gsearch', 'nonbrand')
GROUP BY years_months, device_type
