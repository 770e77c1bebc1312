WITH stays AS (
    SELECT pageview_url,
           lead(epoch_us(created_at)) OVER (PARTITION BY website_session_id
                                            ORDER BY created_at, website_pageview_id)
               - epoch_us(created_at) AS micros
    FROM views
    WHERE website_session_id IS NOT NULL
)
SELECT pageview_url, count(*) AS view_count, count(*) - count(micros) AS exits,
       (20000 * exits + view_count) // (2 * view_count) / 10000 AS exit_rate,
       count(*) FILTER (micros <= 1800000000) AS timed_views,
       avg(micros) FILTER (micros <= 1800000000) / 1000000 AS mean_dwell_seconds
FROM stays
GROUP BY pageview_url
