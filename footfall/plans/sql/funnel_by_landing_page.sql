WITH tested AS (
    SELECT landing_page, if(bought > 0, list_append(met, 7), met) AS met
    FROM $paid_search_steps
    JOIN $all_landings USING (website_session_id)
    JOIN $sessions_with_orders USING (website_session_id)
    WHERE session_start BETWEEN TIMESTAMP '2012-06-19' AND TIMESTAMP '2012-07-28'
      AND landing_page IN ('/home', '/lander-1')
), counts AS (
    SELECT landing_page, step::INT AS step_no, count(*) AS n, count(*) FILTER (step IN met) AS r
    FROM tested, range(1, 8) AS steps (step)
    GROUP BY landing_page, step
)
SELECT landing_page, step_no, n AS total_sessions, r AS reached_sessions,
       (20000 * r + base) // nullif(2 * base, 0) / 100 AS step_rate_percent
FROM (SELECT *, lag(r, 1, n) OVER (PARTITION BY landing_page ORDER BY step_no) AS base FROM counts)
