WITH counts AS (
    SELECT region, activity, utc_date, count(*) AS n
    FROM tracked WHERE ts_us IS NOT NULL AND (is_signup OR is_publish) GROUP BY ALL
), grid AS (
    SELECT *, unnest(['Floodlight - Sign Up Completed', 'Floodlight - Publish Completed']) AS activity
    FROM (SELECT DISTINCT utc_date AS judged_date, unnest(['apac', 'emea', 'latam', 'na']) AS region FROM counts)
)
SELECT region, activity, strftime(judged_date, '%Y%m%d') AS event_day,
       max(coalesce(n, 0)) FILTER (utc_date = judged_date) AS n_rows,
       CAST(median(coalesce(n, 0)) FILTER (utc_date < judged_date) AS BIGINT) AS baseline,
       CASE WHEN baseline = 0 THEN 'no_baseline'
            WHEN n_rows < baseline / 2 THEN 'drop'
            WHEN n_rows > baseline * 2 THEN 'spike'
            ELSE 'normal' END AS flag
FROM (SELECT *, judged_date - CAST(unnest(range(8)) AS INTEGER) AS utc_date FROM grid)
LEFT JOIN counts USING (region, activity, utc_date)
GROUP BY region, activity, judged_date
