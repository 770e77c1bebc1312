WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY pageview_url) AS audience
    FROM (SELECT DISTINCT website_session_id, pageview_url FROM views
          WHERE website_session_id NOTNULL AND pageview_url NOTNULL)
), pairs AS (
    SELECT a.pageview_url,
           b.pageview_url AS related_url,
           count(*) AS shared_sessions,
           count(*) / (any_value(a.audience + b.audience) - count(*)) AS similarity
    FROM audiences a JOIN audiences b USING (website_session_id)
    WHERE a.pageview_url != b.pageview_url
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT pageview_url,
       row_number() OVER (PARTITION BY pageview_url ORDER BY similarity DESC, related_url)::INT
           AS rank_no,
       related_url, shared_sessions, similarity
FROM pairs
QUALIFY rank_no <= 10
