WITH pairs AS (
    SELECT pageview_url AS from_url,
           lead(pageview_url) OVER (PARTITION BY website_session_id
                                    ORDER BY website_pageview_id) AS to_url
    FROM views
    WHERE website_session_id IS NOT NULL AND pageview_url IS NOT NULL
)
SELECT from_url, to_url, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS move_share
FROM pairs
GROUP BY from_url, to_url
