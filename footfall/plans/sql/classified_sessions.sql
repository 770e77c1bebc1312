-- Every session with its standard channel group.
SELECT *, coalesce(
    if(utm_source IS NULL
       AND http_referer IN ('https://www.gsearch.example', 'https://www.bsearch.example'),
       'organic_search', NULL),
    if(utm_campaign = 'nonbrand', 'paid_nonbrand', NULL),
    if(utm_campaign = 'brand', 'paid_brand', NULL),
    if(coalesce(utm_source, http_referer) IS NULL, 'direct_type_in', NULL)
) AS channel_group
FROM $sessions_with_orders
