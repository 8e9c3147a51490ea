WITH in_windows AS (
    SELECT strftime(run_date, '%Y%m%d') AS partition_day, user_id, event_type, epoch_us(ts) AS ts_us,
           min(epoch_us(ts)) FILTER (event_type = 'signup') OVER (PARTITION BY run_date, user_id) AS signup_us
    FROM (SELECT *, CAST(ts AS DATE) + CAST(unnest(range(8)) AS INTEGER) AS run_date FROM events)
    WHERE user_id IS NOT NULL AND ts BETWEEN run_date - 7 AND run_date
)
SELECT partition_day, user_id, signup_us, min(ts_us) AS first_us, max(ts_us) AS last_us, count(*) AS n_repeats
FROM in_windows WHERE event_type = 'purchase' AND ts_us > signup_us
GROUP BY ALL HAVING last_us - first_us > 86400000000
