SELECT order_id, website_session_id, price_cents, utm_source, utm_campaign, utm_content,
       floor((epoch_us(p.created_at) - epoch_us(s.created_at)) / 1000000)::BIGINT
           AS seconds_to_order
FROM purchases p JOIN sessions s USING (website_session_id)
