SELECT partition_day, coalesce(n_rows, 0) AS feed_rows, coalesce(n_clicks, 0) AS feed_clicks,
       coalesce(n_users, 0) AS ledger_users, coalesce(n_lines, 0) AS file_lines,
       feed_clicks > 0 AND ledger_users = 0 AS ledger_missing, feed_rows > 0 AND file_lines = 0 AS export_missing
FROM (SELECT partition_day, count(*) AS n_rows, count(DISTINCT gclid) AS n_clicks FROM exported_conversions GROUP BY 1)
FULL JOIN (SELECT partition_day, count(*) AS n_users FROM reported_users GROUP BY 1) USING (partition_day)
FULL JOIN (SELECT partition_day, count(*) AS n_lines FROM parsed_lines WHERE is_regular GROUP BY 1)
     USING (partition_day)
