WITH spans AS (
    SELECT *, count(*) OVER (PARTITION BY website_session_id ORDER BY epoch_us(created_at)
                             RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_minute
    FROM views
    WHERE website_session_id IS NOT NULL
)
SELECT website_session_id, count(*) AS page_count,
       count(DISTINCT pageview_url) AS distinct_pages, max(in_minute) AS peak_per_minute
FROM spans
GROUP BY website_session_id
HAVING peak_per_minute >= 20 OR page_count >= 200
