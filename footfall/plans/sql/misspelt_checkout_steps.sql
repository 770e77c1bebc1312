SELECT step_no, steps.pageview_url,
       count(DISTINCT website_session_id) FILTER (v.pageview_url = steps.pageview_url)
           AS counted_sessions,
       count(DISTINCT website_session_id) - counted_sessions AS missed_sessions
FROM $checkout_steps steps
LEFT JOIN views v
    ON rtrim(regexp_split_to_array(lower(trim(v.pageview_url, ' ')), '[?#]')[1], '/')
       = steps.pageview_url
GROUP BY step_no, steps.pageview_url
