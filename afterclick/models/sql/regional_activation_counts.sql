-- The counts that activation_forecast aims at, where they are not zero.
SELECT region, partition_day, count(*) AS actual_users
FROM (SELECT region, partition_day
      FROM (SELECT *, min(ts_us) FILTER (is_signup) OVER same AS signup_us
            FROM window_rows WHERE partition_day BETWEEN '20240411' AND '20240417'
            WINDOW same AS (PARTITION BY partition_day, user_id, region))
      WHERE is_publish AND ts_us > signup_us GROUP BY region, partition_day, user_id
      HAVING count(event_date) >= 2 AND max(ts_us) - min(ts_us) > 86400000000)
GROUP BY ALL
