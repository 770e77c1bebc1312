SELECT website_session_id, count(*) AS pvc
FROM views
WHERE website_session_id IS NOT NULL
GROUP BY website_session_id
