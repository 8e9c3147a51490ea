SELECT region, strftime(utc_date, '%Y%m%d') AS partition_day,
       CASE WHEN ts_us IS NULL THEN 'no_time'
            WHEN user_id IS NULL THEN 'null_user'
            WHEN user_id = 'undefined' THEN 'undefined_user'
            ELSE 'ok' END AS status,
       count(*) AS n_rows, count(DISTINCT click_id) AS n_click_ids
FROM tracked GROUP BY ALL
