WITH grid AS (
    SELECT *, unnest([0, 24, 48]) AS min_gap_hours
    FROM (SELECT *, unnest([2, 3, 5]) AS min_repeats FROM (SELECT unnest([3, 7, 14, 28]) AS lookback_days))
), spans AS (
    SELECT lookback_days, user_id, count(event_date) AS n_dated, max(ts_us) - min(ts_us) AS span_us
    FROM (SELECT *, min(ts_us) FILTER (is_signup) OVER (PARTITION BY lookback_days, user_id) AS signup_us
          FROM (SELECT *, unnest([3, 7, 14, 28]) AS lookback_days FROM usable)
          WHERE ts_us BETWEEN epoch_us(DATE '2024-04-10' - lookback_days) AND epoch_us(DATE '2024-04-10'))
    WHERE is_publish AND ts_us > signup_us GROUP BY lookback_days, user_id
)
SELECT lookback_days, min_repeats, min_gap_hours,
       count(*) FILTER (n_dated >= min_repeats AND span_us > min_gap_hours * 3600000000) AS n_users
FROM grid LEFT JOIN spans USING (lookback_days) GROUP BY lookback_days, min_repeats, min_gap_hours
