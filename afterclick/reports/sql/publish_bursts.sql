SELECT user_id, max(n_ahead) AS peak_publishes, first(ts_us ORDER BY n_ahead DESC, ts_us) AS peak_start_us,
       count(*) AS total_publishes
FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY ts_us
                               RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS n_ahead
      FROM (SELECT DISTINCT user_id, ts_us FROM usable WHERE is_publish))
GROUP BY user_id HAVING peak_publishes >= 5
