WITH counts AS (SELECT list_value(*COLUMNS(*)) AS n FROM $funnel_counts),
     rates AS (SELECT [(20000 * n[i + 1] + n[i]) // nullif(2 * n[i], 0) / 100
                       FOR i IN range(1, 7)] AS rate FROM counts)
SELECT rate[1] AS to_products_rate, rate[2] AS to_mrfuzzy_rate, rate[3] AS to_cart_rate,
       rate[4] AS to_shipping_rate, rate[5] AS to_billing_rate, rate[6] AS to_thankyou_rate
FROM rates
