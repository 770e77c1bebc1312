WITH raw (table_name, id, created_at, session_id, blank) AS (
    SELECT 'website_sessions', website_session_id, created_at, website_session_id, false
    FROM website_sessions
    UNION ALL
    SELECT 'website_pageviews', website_pageview_id, created_at, website_session_id,
           coalesce(pageview_url, '') = ''
    FROM website_pageviews
    UNION ALL
    SELECT 'web_orders', order_id, created_at, website_session_id, false FROM web_orders
), judged AS (
    SELECT table_name, created_at::DATE AS created_date,
           CASE WHEN row_number() OVER (PARTITION BY table_name, id) > 1 THEN 'repeat'
                WHEN session_id IS NULL THEN 'no_session'
                WHEN session_id NOT IN (SELECT website_session_id FROM sessions)
                    THEN 'unknown_session'
                WHEN blank THEN 'no_url'
                ELSE 'loaded' END AS outcome
    FROM raw
)
SELECT *, count(*) AS row_count FROM judged GROUP BY ALL
