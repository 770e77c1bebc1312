SELECT a AS sessions,
       b AS to_products, (20000 * b + a) // nullif(2 * a, 0) / 10000 AS to_products_rate,
       c AS to_mrfuzzy, (20000 * c + b) // nullif(2 * b, 0) / 10000 AS to_mrfuzzy_rate,
       d AS to_cart, (20000 * d + c) // nullif(2 * c, 0) / 10000 AS to_cart_rate
FROM $short_funnel_counts AS counts (a, b, c, d)
