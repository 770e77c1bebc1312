SELECT website_session_id, min(rule_id) AS rule_id, arg_min(channel_group, rule_id) AS channel_group
FROM sessions s
LEFT JOIN channel_rules r
    ON (r.utm_source = '*' OR r.utm_source IS NOT DISTINCT FROM s.utm_source)
   AND (r.utm_campaign = '*' OR r.utm_campaign IS NOT DISTINCT FROM s.utm_campaign)
   AND (r.http_referer = '*' OR r.http_referer IS NOT DISTINCT FROM s.http_referer)
GROUP BY website_session_id
