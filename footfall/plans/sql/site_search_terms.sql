WITH terms AS (
    SELECT *,
           nullif(trim(translate(regexp_extract(pageview_url, '^/search\?q=([^&?#/]*)', 1),
                                 '+ABCDEFGHIJKLMNOPQRSTUVWXYZ', ' abcdefghijklmnopqrstuvwxyz'), ' '),
                  '') AS search_term
    FROM views
    WHERE website_session_id NOTNULL AND pageview_url NOTNULL
), followed AS (
    SELECT *,
           lead(website_pageview_id) OVER in_order AS next_id,
           lead(search_term) OVER in_order AS next_term
    FROM terms
    WINDOW in_order AS (PARTITION BY website_session_id ORDER BY website_pageview_id)
)
SELECT search_term,
       count(*) AS searches,
       count(DISTINCT website_session_id) AS sessions,
       count(*) FILTER (next_id IS NULL) AS exits,
       count(*) FILTER (next_term != search_term) AS refinements,
       count(DISTINCT website_session_id) FILTER (EXISTS (
           FROM purchases p
           WHERE p.website_session_id = f.website_session_id AND p.created_at >= f.created_at
       )) AS buying_sessions
FROM followed f
WHERE search_term NOTNULL
GROUP BY search_term
