SELECT landing_time::DATE AS landing_date, landing_page,
       count(*) AS sessions, count(*) FILTER (depth = 1) AS bounced_sessions,
       (20000 * bounced_sessions + count(*)) // (2 * count(*)) / 10000 AS bounce_rate
FROM $all_landings
GROUP BY landing_date, landing_page
