WITH monthly AS (
    SELECT years_months, date_trunc('month', created_at) AS first_day, channel_group,
           count(*) AS n, sum(bought)::BIGINT AS order_count
    FROM $classified_sessions
    GROUP BY ALL
)
SELECT m.years_months, m.channel_group, m.n AS sessions, m.order_count,
       m.n / sum(m.n) OVER (PARTITION BY m.first_day) AS session_share,
       (m.n - earlier.n) / earlier.n AS growth
FROM monthly m
LEFT JOIN monthly earlier
    ON earlier.first_day + INTERVAL 1 MONTH = m.first_day
   AND earlier.channel_group IS NOT DISTINCT FROM m.channel_group
