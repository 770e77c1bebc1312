SELECT utm_source, count(*) AS web, count(*) FILTER (device_type = 'mobile') AS mobile_session,
       (20000 * mobile_session + web) // (2 * web) / 10000 AS pct_mobile
FROM sessions
WHERE utm_campaign = 'nonbrand'
  AND created_at > TIMESTAMP '2012-08-22' AND created_at < TIMESTAMP '2012-11-30'
GROUP BY utm_source
