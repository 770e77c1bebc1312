-- Every session with its month, its number of orders and their revenue.
SELECT s.*, strftime(s.created_at, '%Y-%m') AS years_months,
       (SELECT count(*) FROM purchases p
        WHERE p.website_session_id = s.website_session_id) AS bought,
       (SELECT coalesce(sum(price_cents), 0) FROM purchases p
        WHERE p.website_session_id = s.website_session_id) AS spent
FROM sessions s
