SELECT min(created_at)::DATE AS week_start_date, count(*) AS total_sessions,
       count(*) FILTER (utm_source = 'gsearch') AS gsearch,
       count(*) FILTER (utm_source = 'bsearch') AS bsearch
FROM sessions
WHERE utm_campaign = 'nonbrand'
  AND created_at > TIMESTAMP '2012-08-22' AND created_at < TIMESTAMP '2012-11-29'
GROUP BY date_trunc('week', created_at + INTERVAL 1 DAY)
