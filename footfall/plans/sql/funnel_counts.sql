SELECT count(*) AS total_sessions,
       count(*) FILTER (1 IN met) AS to_products, count(*) FILTER (2 IN met) AS to_mrfuzzy,
       count(*) FILTER (3 IN met) AS to_cart, count(*) FILTER (4 IN met) AS to_shipping,
       count(*) FILTER (5 IN met) AS to_billing, count(*) FILTER (6 IN met) AS to_thankyou
FROM $paid_search_steps
WHERE session_start BETWEEN TIMESTAMP '2012-08-05' AND TIMESTAMP '2012-09-05'
