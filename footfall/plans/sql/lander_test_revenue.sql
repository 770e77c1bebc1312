WITH rates AS (
    SELECT avg(bought) FILTER (landing_page = '/home') AS home_cvr,
           avg(bought) FILTER (landing_page = '/lander-1') AS lander_cvr
    FROM $lander_test_landings JOIN $sessions_with_orders USING (website_session_id)
), later AS (
    SELECT count(DISTINCT website_session_id) AS later_sessions,
           avg(price_cents) AS mean_price_cents
    FROM sessions s LEFT JOIN purchases USING (website_session_id)
    WHERE (utm_source, utm_campaign) = ('gsearch', 'nonbrand')
      AND s.created_at > TIMESTAMP '2012-07-28'
)
SELECT *, (lander_cvr - home_cvr) * later_sessions AS extra_orders,
       extra_orders * mean_price_cents AS extra_revenue_cents
FROM rates, later
