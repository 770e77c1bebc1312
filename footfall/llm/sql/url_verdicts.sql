WITH rules(action, host, path) AS (
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict
FROM parsed LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, action
    FROM rules
    WHERE ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) ON true
