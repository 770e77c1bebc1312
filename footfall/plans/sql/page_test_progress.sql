WITH entries AS (
    SELECT test_name, goal_url, v.*, pageview_url = control_url AS control
    FROM page_tests
    JOIN views v ON pageview_url IN (control_url, variant_url)
    WHERE website_session_id IS NOT NULL
      AND created_at >= starts_at AND (ends_at IS NULL OR created_at <= ends_at)
    QUALIFY row_number() OVER (PARTITION BY test_name, website_session_id
                               ORDER BY website_pageview_id) = 1
), outcomes AS (
    SELECT test_name, created_at::DATE AS entry_date, control,
           EXISTS (SELECT 1 FROM views g
                   WHERE g.website_session_id = e.website_session_id
                     AND g.pageview_url = e.goal_url
                     AND g.website_pageview_id > e.website_pageview_id) AS goal
    FROM entries e
)
SELECT DISTINCT test_name, entry_date,
       count(*) FILTER (control) OVER so_far AS control_sessions,
       count(*) FILTER (control AND goal) OVER so_far AS control_goals,
       count(*) FILTER (NOT control) OVER so_far AS variant_sessions,
       count(*) FILTER (NOT control AND goal) OVER so_far AS variant_goals,
       (variant_sessions - control_sessions) / sqrt(variant_sessions + control_sessions) AS split_z
FROM outcomes
WINDOW so_far AS (PARTITION BY test_name ORDER BY entry_date)
