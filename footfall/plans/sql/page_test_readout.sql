WITH counts AS (
    SELECT test_name,
           count(*) FILTER (arm = 'control') AS a, count(*) FILTER (arm = 'control' AND goal) AS x,
           count(*) FILTER (arm = 'variant') AS b, count(*) FILTER (arm = 'variant' AND goal) AS y,
           count(DISTINCT website_session_id) AS either
    FROM page_tests LEFT JOIN $page_test_arms USING (test_name)
    GROUP BY test_name
)
SELECT test_name, a AS control_sessions, x AS control_goals, b AS variant_sessions,
       y AS variant_goals, a + b - either AS both_sessions,
       y / nullif(b, 0) - x / nullif(a, 0) AS lift,
       lift / nullif(sqrt(p * (1 - p) * (1 / nullif(a, 0) + 1 / nullif(b, 0))), 0) AS z_score
FROM (SELECT *, (x + y) / nullif(a + b, 0) AS p FROM counts)
