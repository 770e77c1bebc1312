SELECT * FROM $session_visits
