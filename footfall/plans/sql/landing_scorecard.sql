SELECT years_months, utm_source,
       row_number() OVER (PARTITION BY years_months, utm_source
                          ORDER BY count(*) DESC, landing_page)::INT AS rank_no,
       landing_page, count(*) AS sessions, count(*) FILTER (depth = 1) AS bounced_sessions,
       sum(bought)::BIGINT AS order_count, sum(spent)::BIGINT AS revenue_cents
FROM $sessions_with_orders JOIN $all_landings USING (website_session_id)
WHERE landing_page IS NOT NULL
GROUP BY years_months, utm_source, landing_page
QUALIFY rank_no <= 5
