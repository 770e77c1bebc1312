WITH arrivals AS (
    SELECT website_session_id, step_no, epoch_us(min(created_at)) AS micros
    FROM views JOIN $checkout_steps USING (pageview_url)
    GROUP BY ALL
), waits AS (
    SELECT device_type, later.step_no, count(*) AS n,
           list_sort(list((later.micros - earlier.micros) // 1000000)) AS seconds
    FROM sessions
    JOIN arrivals earlier USING (website_session_id)
    JOIN arrivals later USING (website_session_id)
    WHERE later.step_no = earlier.step_no + 1 AND later.micros >= earlier.micros
    GROUP BY ALL
)
SELECT device_type, step_no, n AS sessions,
       seconds[(n + 1) // 2] AS median_seconds, seconds[(9 * n + 9) // 10] AS p90_seconds
FROM waits
