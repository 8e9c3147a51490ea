SELECT partition_day, coalesce(n_rows, 0) AS feed_rows, coalesce(n_users, 0) AS ledger_users
FROM (SELECT partition_day, count(*) AS n_rows FROM exported_conversions GROUP BY 1)
FULL JOIN (SELECT partition_day, count(*) AS n_users FROM reported_users GROUP BY 1) USING (partition_day)
