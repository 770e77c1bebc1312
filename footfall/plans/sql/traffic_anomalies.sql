WITH judged AS (
    SELECT d.utm_source, d.session_date, d.n, median(earlier.n) AS expected
    FROM $daily_source_traffic d
    JOIN $daily_source_traffic earlier
        ON earlier.utm_source IS NOT DISTINCT FROM d.utm_source
       AND d.session_date - earlier.session_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT utm_source, session_date, n AS sessions, expected AS expected_sessions,
       if(n > expected, 'up', 'down') AS direction
FROM judged
WHERE 2 * abs(n - expected) > expected AND (n - expected) ** 2 > 9 * (expected + 1)
