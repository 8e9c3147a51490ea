-- `suppressed` lists who is in the ledger at the start of each day. Its null user keeps the days going.
WITH RECURSIVE seen_carriers AS (
    SELECT DISTINCT run_date, strftime(run_date, '%Y%m%d') AS partition_day, click_id, user_id
    FROM (SELECT *, DATE '2024-04-10' + CAST(unnest(range(7)) AS INTEGER) AS run_date FROM tracked)
    WHERE user_id IS NOT NULL
      AND (loaded_us IS NULL OR loaded_us <= epoch_us(timezone('Australia/Sydney', run_date + INTERVAL 30 HOUR)))
), suppressed(run_date, user_id) AS (
    SELECT DATE '2024-04-10', user_id FROM (FROM earlier_ledger UNION SELECT NULL)
    UNION
    SELECT run_date + 1, user_id
    FROM (FROM suppressed
          UNION
          SELECT carrier.run_date, carrier.user_id
          FROM seen_touches JOIN seen_carriers carrier USING (partition_day, click_id)
          ANTI JOIN suppressed ON suppressed.user_id = seen_touches.user_id
          WHERE carrier.run_date IN (SELECT run_date FROM suppressed))
    WHERE run_date < DATE '2024-04-16'
), feed AS (
    SELECT partition_day, click_id, ts_us
    FROM seen_touches ANTI JOIN (SELECT strftime(run_date, '%Y%m%d') AS partition_day, user_id FROM suppressed)
                      USING (partition_day, user_id)
    WHERE partition_day BETWEEN '20240410' AND '20240416'
)
SELECT 'primary' AS output, partition_day, click_id AS id, ts_us AS timestampMicros FROM feed
UNION ALL SELECT DISTINCT 'ledger', partition_day, user_id, NULL
          FROM feed JOIN seen_carriers USING (partition_day, click_id)
