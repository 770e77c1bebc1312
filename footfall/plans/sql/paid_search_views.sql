-- The views of paid nonbrand sessions from the main search engine, with their session's start.
SELECT views.*, sessions.created_at AS session_start
FROM views JOIN sessions USING (website_session_id)
WHERE (utm_source, utm_campaign) = ('gsearch', 'nonbrand')
