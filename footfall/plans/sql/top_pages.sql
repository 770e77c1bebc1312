SELECT pageview_url, count(*) AS pvc FROM views GROUP BY pageview_url
