-- The table after a refresh that brought nothing new.
SELECT created_at::DATE AS session_date, utm_source, count(*) AS sessions,
       sum(bought)::BIGINT AS order_count, sum(spent)::BIGINT AS revenue_cents,
       'unchanged' AS row_status
FROM $sessions_with_orders
GROUP BY ALL
