SELECT date_trunc('hour', created_at) AS hour_start, utm_source, utm_campaign, count(*) AS sessions,
       count(*) FILTER (device_type = 'mobile') AS mobile_sessions,
       count(*) FILTER (device_type = 'desktop') AS desktop_sessions
FROM sessions
GROUP BY ALL
