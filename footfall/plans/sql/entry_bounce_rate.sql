SELECT landing_page, n AS sessions, b AS bounced_sessions,
       (20000 * b + n) // (2 * n) / 10000 AS bounce_rate
FROM (SELECT landing_page, count(*) AS n, count(*) FILTER (depth = 1) AS b
      FROM $all_landings JOIN sessions USING (website_session_id)
      WHERE created_at BETWEEN TIMESTAMP '2014-01-01' AND TIMESTAMP '2014-02-01'
      GROUP BY landing_page)
