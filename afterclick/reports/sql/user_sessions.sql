WITH starts AS (
    SELECT user_id, ts_us AS start_us FROM (SELECT DISTINCT user_id, ts_us FROM usable)
    QUALIFY coalesce(ts_us - lag(ts_us) OVER (PARTITION BY user_id ORDER BY ts_us) > 1800000000, true)
)
SELECT usable.user_id, start_us, max(ts_us) AS end_us, count(*) AS n_rows, count(*) FILTER (is_publish) AS n_publishes,
       first(click_id ORDER BY ts_us, click_id) FILTER (click_id IS NOT NULL) AS entry_click_id
FROM usable ASOF JOIN starts ON usable.user_id = starts.user_id AND ts_us >= start_us
GROUP BY usable.user_id, start_us
