SELECT channel_group, utm_source, utm_campaign, http_referer
FROM $classified_sessions
WHERE created_at < TIMESTAMP '2012-12-23'
GROUP BY ALL
