WITH feed AS (SELECT partition_day, click_id, ts_us FROM touches WHERE partition_day = '20240410')
SELECT 'primary' AS output, partition_day, click_id AS id, ts_us AS timestampMicros FROM feed
UNION ALL SELECT DISTINCT 'ledger', partition_day, user_id, NULL
          FROM feed JOIN tracked USING (click_id) WHERE user_id IS NOT NULL
