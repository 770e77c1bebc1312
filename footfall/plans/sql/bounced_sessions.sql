SELECT website_session_id, landing_page, pvc AS count_of_pages_viewed
FROM $session_landing_pages JOIN $session_depth USING (website_session_id)
WHERE pvc = 1
