SELECT (p.created_at::DATE - s.created_at::DATE)::INT AS delay_days,
       count(*) AS order_count, coalesce(sum(price_cents), 0)::BIGINT AS revenue_cents,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS share_so_far
FROM purchases p JOIN sessions s USING (website_session_id)
GROUP BY delay_days
