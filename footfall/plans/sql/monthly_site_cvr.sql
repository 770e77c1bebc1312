SELECT years_months, count(*) AS session_count, sum(bought)::BIGINT AS order_count,
       (20000 * order_count + session_count) // (2 * session_count) / 100 AS cvr_percent
FROM $sessions_with_orders
WHERE created_at BETWEEN TIMESTAMP '2012-03-01' AND TIMESTAMP '2012-11-30'
GROUP BY years_months
