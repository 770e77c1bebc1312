SELECT created_at::DATE - back::INT AS period_start,
       row_number() OVER (PARTITION BY period_start
                          ORDER BY count(*) DESC, pageview_url)::INT AS rank_no,
       pageview_url, count(*) AS view_count
FROM views, range(7) AS days (back)
WHERE pageview_url IS NOT NULL
GROUP BY period_start, pageview_url
QUALIFY rank_no <= 10
