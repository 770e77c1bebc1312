SELECT website_session_id,
       (1 IN met)::INT AS product_made_it, (2 IN met)::INT AS mrfuzzy_made_it,
       (3 IN met)::INT AS cart_made_it, (4 IN met)::INT AS shipping_made_it,
       (5 IN met)::INT AS billing_made_it, (6 IN met)::INT AS thankyou_made_it
FROM $paid_search_steps
WHERE session_start BETWEEN TIMESTAMP '2012-06-19' AND TIMESTAMP '2012-07-28'
