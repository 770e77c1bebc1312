-- Sessions and orders of every source on every day from the first session to the last.
WITH days AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE,
                                  INTERVAL 1 DAY))::DATE AS session_date
    FROM sessions
), grid AS (SELECT * FROM days, (SELECT DISTINCT utm_source FROM sessions))
SELECT grid.utm_source, session_date,
       count(website_session_id) AS n, coalesce(sum(bought), 0)::BIGINT AS order_count
FROM grid
LEFT JOIN $sessions_with_orders s
    ON s.created_at::DATE = session_date AND s.utm_source IS NOT DISTINCT FROM grid.utm_source
GROUP BY ALL
