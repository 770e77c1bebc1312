WITH arms AS (
    SELECT DISTINCT pageview_url, website_session_id,
           (SELECT coalesce(sum(price_cents), 0) FROM purchases p
            WHERE p.website_session_id = v.website_session_id) AS spent
    FROM views v
    WHERE website_session_id IS NOT NULL
      AND created_at BETWEEN TIMESTAMP '2012-09-10' AND TIMESTAMP '2012-11-10'
), recent AS (
    SELECT count(DISTINCT website_session_id) AS month_sessions
    FROM views
    WHERE pageview_url IN ('/billing', '/billing-2')
      AND created_at BETWEEN TIMESTAMP '2012-10-30' AND TIMESTAMP '2012-11-30'
), means AS (
    SELECT count(*) FILTER (pageview_url = '/billing') AS old_sessions,
           count(*) FILTER (pageview_url = '/billing-2') AS new_sessions,
           avg(spent) FILTER (pageview_url = '/billing') AS old_cents_per_session,
           avg(spent) FILTER (pageview_url = '/billing-2') AS new_cents_per_session,
           new_cents_per_session - old_cents_per_session AS lift_cents
    FROM arms
)
SELECT *, lift_cents * month_sessions AS month_lift_cents FROM means, recent
