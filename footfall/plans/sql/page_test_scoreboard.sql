SELECT test_name, arm, count(*) AS sessions, count(*) FILTER (goal) AS goal_sessions,
       (20000 * goal_sessions + count(*)) // (2 * count(*)) / 100 AS goal_rate_percent
FROM $page_test_arms
GROUP BY test_name, arm
