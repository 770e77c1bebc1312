SELECT week_start, n AS total_sessions, b AS bounced_sessions,
       (20000 * b + n) // (2 * n) / 100 AS bounce_rate_percent
FROM (SELECT week_start, sum(total_sessions)::BIGINT AS n, sum(bounced_sessions)::BIGINT AS b
      FROM $weekly_bounce_by_page GROUP BY week_start)
