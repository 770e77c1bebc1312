SELECT bill_version, n AS total_sessions, c AS completed_sessions,
       (20000 * (n - c) + n) // (2 * n) / 100 AS abandon_rate_percent
FROM (SELECT bill_version, count(*) AS n, sum(made_it_to_thankyou)::BIGINT AS c
      FROM $billing_exposures GROUP BY bill_version)
