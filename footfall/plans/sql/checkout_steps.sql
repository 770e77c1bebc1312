-- The pages from the product list to an order.
SELECT * FROM (
    VALUES (1, '/products'), (2, '/the-original-mr-fuzzy'), (3, '/cart'),
           (4, '/shipping'), (5, '/billing'), (6, '/thank-you-for-your-order')
) AS steps (step_no, pageview_url)
