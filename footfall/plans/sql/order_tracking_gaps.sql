WITH signs AS (
    SELECT website_session_id, website_pageview_id FROM views
    WHERE pageview_url = '/thank-you-for-your-order'
    UNION ALL BY NAME
    SELECT website_session_id, order_id FROM purchases
)
SELECT website_session_id, if(count(order_id) = 0, 'no_order', 'no_thankyou') AS gap_kind,
       count(website_pageview_id) AS thankyou_views, count(order_id) AS order_count
FROM signs
WHERE website_session_id IS NOT NULL
GROUP BY website_session_id
HAVING thankyou_views = 0 OR order_count = 0
