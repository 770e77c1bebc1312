WITH starts AS (
    SELECT *,
           created_at > lag(created_at) OVER (PARTITION BY website_session_id ORDER BY created_at)
                        + INTERVAL 1800 SECOND AS is_start
    FROM views
    WHERE website_session_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_start)
                  OVER (PARTITION BY website_session_id ORDER BY created_at) AS visit_no
    FROM starts
)
SELECT website_session_id, min(created_at) AS visit_start, max(created_at) AS visit_end,
       count(*) AS page_count
FROM numbered
GROUP BY website_session_id, visit_no
