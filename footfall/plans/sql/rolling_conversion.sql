SELECT utm_source, session_date, n AS sessions, order_count,
       (sum(n) OVER recent)::BIGINT AS sessions_28d,
       (sum(order_count) OVER recent)::BIGINT AS orders_28d,
       (20000 * orders_28d + sessions_28d) // nullif(2 * sessions_28d, 0) / 10000 AS cvr_28d
FROM $daily_source_traffic
WINDOW recent AS (PARTITION BY utm_source ORDER BY session_date RANGE INTERVAL 27 DAY PRECEDING)
