SELECT gclid, count(*) AS n_rows, count(DISTINCT partition_day) AS n_days, count(DISTINCT timestampMicros) AS n_times,
       min(partition_day) AS first_day, max(partition_day) AS last_day
FROM exported_conversions WHERE gclid IS NOT NULL GROUP BY gclid HAVING n_rows >= 2
