SELECT DISTINCT website_session_id,
       list_position(['/billing', '/billing-2'], pageview_url) AS bill_version,
       EXISTS (SELECT 1 FROM views g
               WHERE g.website_session_id = v.website_session_id
                 AND g.pageview_url = '/thank-you-for-your-order')::INT AS made_it_to_thankyou
FROM views v
WHERE website_session_id IS NOT NULL AND bill_version IS NOT NULL
  AND created_at <= TIMESTAMP '2012-11-10'
  AND website_pageview_id >= (SELECT min(website_pageview_id) FROM views
                              WHERE pageview_url = '/billing-2')
