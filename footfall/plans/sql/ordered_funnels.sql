WITH RECURSIVE steps AS (
    SELECT *, dense_rank() OVER (PARTITION BY funnel_name ORDER BY step_no) AS depth
    FROM funnel_steps
), hits AS (
    SELECT funnel_name, depth, website_session_id, website_pageview_id AS id
    FROM steps JOIN views USING (pageview_url)
    WHERE website_session_id IS NOT NULL
), reached AS (
    SELECT funnel_name, depth, website_session_id, min(id) AS id
    FROM hits WHERE depth = 1 GROUP BY ALL
    UNION ALL
    SELECT funnel_name, hits.depth, website_session_id, min(hits.id)
    FROM reached JOIN hits USING (funnel_name, website_session_id)
    WHERE hits.depth = reached.depth + 1 AND hits.id > reached.id
    GROUP BY ALL
), counts AS (
    SELECT funnel_name, step_no, count(DISTINCT website_session_id) AS r
    FROM steps LEFT JOIN reached USING (funnel_name, depth)
    GROUP BY ALL
)
SELECT funnel_name, step_no, r AS reached_sessions,
       r - lead(r, 1, 0) OVER (PARTITION BY funnel_name ORDER BY step_no) AS stopped_sessions
FROM counts
