WITH visited AS (SELECT *, date_trunc('month', created_at) AS first_day FROM $sessions_with_orders),
months AS (
    SELECT first_day, years_months, count(*) AS n, avg(bought) AS cvr FROM visited GROUP BY ALL
), segments AS (
    SELECT first_day, utm_source, device_type, avg(bought) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY first_day) AS share
    FROM visited
    GROUP BY first_day, utm_source, device_type
), effects AS (
    SELECT s.first_day, sum((s.share + earlier.share) / 2 * (s.rate - earlier.rate)) AS effect
    FROM segments s
    JOIN segments earlier
        ON earlier.first_day + INTERVAL 1 MONTH = s.first_day
       AND earlier.utm_source IS NOT DISTINCT FROM s.utm_source
       AND earlier.device_type IS NOT DISTINCT FROM s.device_type
    GROUP BY ALL
)
SELECT m.years_months, m.n AS sessions, m.cvr, m.cvr - earlier.cvr AS change,
       if(change IS NULL, NULL, coalesce(effect, 0)) AS rate_effect,
       change - rate_effect AS mix_effect
FROM months m
LEFT JOIN effects USING (first_day)
LEFT JOIN months earlier ON earlier.first_day + INTERVAL 1 MONTH = m.first_day
