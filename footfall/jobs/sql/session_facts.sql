WITH activity AS (
    SELECT website_session_id, count(*) AS n, max(step_no) AS furthest,
           first(pageview_url ORDER BY website_pageview_id) AS landing_page,
           last(pageview_url ORDER BY website_pageview_id) AS exit_page,
           (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS duration_seconds
    FROM views LEFT JOIN $checkout_steps USING (pageview_url)
    GROUP BY website_session_id
)
SELECT website_session_id, created_at, utm_source, utm_campaign, device_type,
       landing_page, exit_page, coalesce(n, 0) AS page_count, page_count = 1 AS bounced,
       duration_seconds, coalesce(furthest, 0) AS furthest_step,
       bought AS order_count, spent::BIGINT AS revenue_cents
FROM $sessions_with_orders LEFT JOIN activity USING (website_session_id)
