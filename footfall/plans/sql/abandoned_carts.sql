SELECT website_pageview_id,
       website_session_id,
       created_at AS cart_time,
       (SELECT last(v.pageview_url ORDER BY v.created_at, v.website_pageview_id)
        FROM views v
        WHERE v.website_session_id = cart.website_session_id
          AND v.created_at BETWEEN cart.created_at AND span_end) AS last_page
FROM (SELECT *, created_at + INTERVAL 24 HOURS AS span_end
      FROM views
      WHERE pageview_url = '/cart' AND website_session_id NOTNULL
      QUALIFY coalesce(lead(created_at) OVER (PARTITION BY website_session_id
                                              ORDER BY created_at, website_pageview_id) > span_end,
                       true)) cart
WHERE span_end < (SELECT max(created_at) FROM views WHERE website_session_id NOTNULL)
  AND NOT EXISTS (FROM purchases p
                  WHERE p.website_session_id = cart.website_session_id
                    AND p.created_at BETWEEN cart.created_at AND span_end)
