SELECT grouping(years_months, utm_source, utm_campaign, device_type)::INT AS rolled_up,
       years_months, utm_source, utm_campaign, device_type,
       count(*) AS sessions, count(*) FILTER (bought > 0) AS buying_sessions,
       sum(bought)::BIGINT AS order_count, sum(spent)::BIGINT AS revenue_cents,
       (20000 * order_count + count(*)) // (2 * count(*)) / 10000 AS cvr
FROM $sessions_with_orders
GROUP BY CUBE (years_months, utm_source, utm_campaign, device_type)
HAVING count(*) > 0
