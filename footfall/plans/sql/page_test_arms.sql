-- Each session in each arm of each page test, and whether it ever saw the goal.
SELECT DISTINCT test_name, arm, website_session_id,
       EXISTS (SELECT 1 FROM views g
               WHERE g.website_session_id = v.website_session_id
                 AND g.pageview_url = t.goal_url) AS goal
FROM (SELECT *, 'control' AS arm, control_url AS url FROM page_tests
      UNION ALL SELECT *, 'variant', variant_url FROM page_tests) t
JOIN views v ON v.pageview_url = t.url
WHERE website_session_id IS NOT NULL
  AND created_at >= starts_at AND (ends_at IS NULL OR created_at <= ends_at)
