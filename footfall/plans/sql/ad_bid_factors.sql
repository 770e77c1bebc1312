WITH nonbrand AS (SELECT * FROM $sessions_with_orders WHERE utm_campaign = 'nonbrand')
SELECT utm_source, utm_content, device_type,
       count(*) AS sessions, count(*) FILTER (bought > 0) AS buying_sessions,
       count(*) * (SELECT avg((bought > 0)::INT) FROM nonbrand) AS expected_buyers,
       (buying_sessions + 20)
           / (count(*) * (SELECT avg((bought > 0)::INT) FROM nonbrand) + 20) AS bid_factor
FROM nonbrand
GROUP BY utm_source, utm_content, device_type
