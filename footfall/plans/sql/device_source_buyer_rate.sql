SELECT device_type, utm_source, count(*) FILTER (bought > 0) AS order_count, count(*) AS sessions,
       (200000 * order_count + count(*)) // (2 * count(*)) / 100000 AS cvr
FROM $sessions_with_orders
WHERE utm_campaign = 'nonbrand'
  AND created_at BETWEEN TIMESTAMP '2012-08-22' AND TIMESTAMP '2012-09-18'
GROUP BY device_type, utm_source
