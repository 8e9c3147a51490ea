-- `suppressed` lists who is in the ledger at the start of each day. Its null user keeps the days going.
WITH RECURSIVE suppressed(run_date, user_id) AS (
    SELECT DATE '2024-04-10', user_id FROM (FROM earlier_ledger UNION SELECT NULL)
    UNION
    SELECT run_date + 1, user_id
    FROM (FROM suppressed
          UNION
          SELECT today.run_date, carrier.user_id
          FROM (SELECT DISTINCT run_date FROM suppressed) today
          JOIN touches ON touches.partition_day = strftime(today.run_date, '%Y%m%d')
          JOIN tracked carrier USING (click_id)
          ANTI JOIN suppressed ON suppressed.user_id = touches.user_id)
    WHERE run_date < DATE '2024-04-16'
), feed AS (
    SELECT partition_day, click_id, ts_us
    FROM touches ANTI JOIN (SELECT strftime(run_date, '%Y%m%d') AS partition_day, user_id FROM suppressed)
                 USING (partition_day, user_id)
    WHERE partition_day BETWEEN '20240410' AND '20240416'
)
SELECT 'primary' AS output, partition_day, click_id AS id, ts_us AS timestampMicros, NULL AS Conversion_Time FROM feed
UNION ALL SELECT DISTINCT 'ledger', partition_day, user_id, NULL, NULL
          FROM feed JOIN tracked USING (click_id) WHERE user_id IS NOT NULL
UNION ALL SELECT 'secondary', partition_day, Microsoft_Click_ID, NULL, Conversion_Time
          FROM secondary_shards WHERE partition_day BETWEEN '20240410' AND '20240416'
