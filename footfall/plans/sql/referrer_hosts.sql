WITH parsed AS (
    SELECT *, translate(regexp_split_to_array(split_part(http_referer, '://', 2), '[/:?#]')[1],
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM $sessions_with_orders
    WHERE utm_source IS NULL AND http_referer IS NOT NULL
)
SELECT nullif(if(starts_with(host, 'www.'), host[5:], host), '') AS referrer_host,
       count(*) AS sessions, count(DISTINCT http_referer) AS referrers,
       sum(bought)::BIGINT AS order_count
FROM parsed
GROUP BY ALL
