WITH seen AS (
    SELECT *, min(ts_us) FILTER (is_signup) OVER (PARTITION BY wait_days, partition_day, user_id) AS signup_us
    FROM (SELECT *, unnest([0, 1, 3, 7]) AS wait_days FROM window_rows)
    WHERE loaded_us IS NULL
       OR loaded_us <= epoch_us(timezone('Australia/Sydney', run_date + wait_days + INTERVAL 30 HOUR))
)
SELECT wait_days, count(*) AS n_activations, count(DISTINCT user_id) AS n_users,
       n_users / (SELECT count(DISTINCT user_id) FROM activations) AS share_of_users
FROM (SELECT wait_days, partition_day, user_id FROM seen WHERE is_publish AND ts_us > signup_us
      GROUP BY ALL HAVING count(event_date) >= 2 AND max(ts_us) - min(ts_us) > 86400000000)
GROUP BY wait_days
