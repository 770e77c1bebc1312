WITH judged AS (
    SELECT *,
           if(website_session_id IS NULL, created_at, max(created_at) OVER whole)
               < (max(created_at) OVER ())::DATE - 365 AS expired,
           website_session_id NOTNULL
               AND website_pageview_id = min(website_pageview_id) OVER whole AS is_entry,
           website_session_id NOTNULL AND count(*) OVER whole = 1 AS is_bounce
    FROM views
    WINDOW whole AS (PARTITION BY website_session_id)
)
SELECT created_at::DATE AS view_date,
       pageview_url,
       count(*) FILTER (NOT expired) AS kept_views,
       count(*) FILTER (expired) AS expired_views,
       count(*) FILTER (expired AND is_entry) AS expired_entries,
       count(*) FILTER (expired AND is_bounce) AS expired_bounces
FROM judged
GROUP BY ALL
