WITH spells AS (
    SELECT created_at AS since,
           least(created_at + INTERVAL 1800 SECONDS,
                 lead(created_at) OVER (PARTITION BY website_session_id ORDER BY created_at)) AS until
    FROM views
    WHERE website_session_id NOTNULL
), by_hour AS (
    SELECT hour_start,
           greatest(since, hour_start) AS since,
           least(until, hour_start + INTERVAL 1 HOUR) AS until
    FROM (SELECT *, unnest(range(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS hour_start
          FROM spells WHERE since < until)
), levels AS (
    SELECT hour_start, at_time, count(*) AS active
    FROM (SELECT DISTINCT hour_start, since AS at_time FROM by_hour) JOIN by_hour USING (hour_start)
    WHERE since <= at_time AND at_time < until
    GROUP BY hour_start, at_time
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY active DESC, at_time) = 1
)
SELECT hour_start,
       active AS peak_sessions,
       at_time AS peak_time,
       sum(epoch_us(until) - epoch_us(since)) / 3600e6 AS mean_sessions
FROM levels JOIN by_hour USING (hour_start)
GROUP BY ALL
