SELECT pageview_url, count(*) AS view_count, count(page_count) AS crawler_views,
       (20000 * crawler_views + view_count) // (2 * view_count) / 10000 AS crawler_share
FROM views LEFT JOIN $crawler_sessions USING (website_session_id)
GROUP BY pageview_url
HAVING crawler_views > 0
