SELECT years_months, utm_source AS channel_type,
       count(*) AS session_count, sum(bought)::BIGINT AS order_count,
       (20000 * order_count + session_count) // (2 * session_count) / 100 AS cvr_percent
FROM $sessions_with_orders
GROUP BY years_months, utm_source
