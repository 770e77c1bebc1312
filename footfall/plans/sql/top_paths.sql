WITH routes AS (
    SELECT string_agg(pageview_url, ' > ' ORDER BY website_pageview_id) AS route,
           website_session_id IN (SELECT website_session_id FROM purchases) AS buys
    FROM views
    WHERE website_session_id IS NOT NULL AND pageview_url IS NOT NULL
    GROUP BY website_session_id
)
SELECT row_number() OVER (ORDER BY count(*) DESC, route)::INT AS rank_no, route,
       count(*) AS sessions, count(*) FILTER (buys) AS buying_sessions
FROM routes
GROUP BY route
HAVING count(*) >= 2
QUALIFY rank_no <= 100
