SELECT 'top_pages' AS report, count(*) AS row_count,
       coalesce(sum(pvc), 0)::BIGINT AS count_total
FROM $top_pages
UNION ALL SELECT 'session_depth', count(*), coalesce(sum(pvc), 0)::BIGINT FROM $session_depth
UNION ALL SELECT 'landing_by_time', count(*), NULL FROM $landing_by_time
UNION ALL SELECT 'top_entry_pages', count(*), coalesce(sum(hit_count), 0)::BIGINT
FROM $top_entry_pages
UNION ALL SELECT 'entry_bounce_rate', count(*), coalesce(sum(sessions), 0)::BIGINT
FROM $entry_bounce_rate
