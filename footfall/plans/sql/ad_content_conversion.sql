SELECT utm_content, count(*) AS sessions, sum(bought)::BIGINT AS ords,
       (20000 * ords + count(*)) // (2 * count(*)) / 10000 AS conversion_rate
FROM $sessions_with_orders
GROUP BY utm_content
