SELECT partition_day, gclid, timestampMicros, ts_us AS nearest_us,
       CASE WHEN gclid IS NULL THEN 'null_click'
            WHEN ts_us IS NULL THEN 'unknown_click'
            WHEN ts_us = timestampMicros THEN 'matched'
            ELSE 'time_differs' END AS status
FROM exported_conversions LEFT JOIN (FROM tracked WHERE ts_us IS NOT NULL) ON gclid = click_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY partition_day, gclid, timestampMicros ORDER BY abs(ts_us - timestampMicros), ts_us)
