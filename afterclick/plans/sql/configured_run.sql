WITH sources AS (
    SELECT * FROM tracked WHERE region <> 'apac'
), landed AS (
    SELECT *, min(ts_us) FILTER (activity = 'Floodlight - Landing Viewed') OVER (PARTITION BY user_id) AS landed_us
    FROM sources
    WHERE user_id NOT IN ('', 'undefined', 'null')
      AND ts_us BETWEEN epoch_us(DATE '2024-03-27') AND epoch_us(DATE '2024-04-10')
), drafters AS (
    SELECT user_id, max(ts_us) AS last_us
    FROM landed WHERE activity = 'Floodlight - Draft Saved' AND ts_us > landed_us
    GROUP BY user_id HAVING count(event_date) >= 3 AND max(ts_us) - min(ts_us) > 48 * 3600000000
), last_drafts AS (
    SELECT DISTINCT user_id, click_id, ts_us FROM landed JOIN drafters USING (user_id) WHERE ts_us = last_us
), offered AS (
    SELECT regexp_extract(request, 'ord=(\w+)', 1) AS id, ts_us FROM landed JOIN drafters USING (user_id) WHERE id <> ''
    UNION ALL SELECT click_id, ts_us FROM last_drafts
)
SELECT 'primary' AS output, '20240410' AS partition_day, click_id AS id, ts_us AS timestampMicros,
       (SELECT max(cmConfig.conversion.floodlightActivityId) FROM upload_profiles WHERE api = 'CM' AND env = 'test')
           AS floodlightActivityId,
       NULL AS Conversion_Name, NULL AS Conversion_Time
FROM last_drafts
UNION ALL SELECT DISTINCT 'ledger', '20240410', user_id, NULL, NULL, NULL, NULL
          FROM sources SEMI JOIN last_drafts USING (click_id) WHERE user_id IS NOT NULL
UNION ALL SELECT 'secondary', '20240410', id, NULL, NULL, 'Repeat Draft',
                 strftime(make_timestamp(max(ts_us)) - INTERVAL 3 HOUR, '%Y-%m-%d %H:%M:%S')
          FROM offered GROUP BY id
