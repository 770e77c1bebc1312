WITH seen AS (
    SELECT website_session_id, pageview_url, min(created_at) AS first_seen
    FROM views
    WHERE website_session_id IS NOT NULL AND pageview_url IS NOT NULL
    GROUP BY ALL
)
SELECT pageview_url, count(DISTINCT seen.website_session_id) AS sessions,
       count(order_id) AS order_count, coalesce(sum(price_cents), 0)::BIGINT AS revenue_cents,
       revenue_cents / count(DISTINCT seen.website_session_id) AS cents_per_session
FROM seen
LEFT JOIN purchases p
    ON p.website_session_id = seen.website_session_id AND p.created_at >= first_seen
GROUP BY pageview_url
