-- `suppressed` lists who is in the ledger at the start of each day. Its null user keeps the days going.
WITH RECURSIVE suppressed(run_date, user_id) AS (
    SELECT DATE '2024-04-10', user_id FROM (FROM earlier_ledger UNION SELECT NULL)
    UNION
    SELECT run_date + 1, user_id
    FROM (FROM suppressed
          UNION
          SELECT today.run_date, carrier.user_id
          FROM (SELECT DISTINCT run_date FROM suppressed) today
          JOIN seen_touches ON seen_touches.partition_day = strftime(today.run_date, '%Y%m%d')
          JOIN tracked carrier USING (click_id)
          ANTI JOIN suppressed ON suppressed.user_id = seen_touches.user_id
          WHERE loaded_us IS NULL
             OR loaded_us <= epoch_us(timezone('Australia/Sydney', today.run_date + INTERVAL 30 HOUR)))
    WHERE run_date < DATE '2024-04-12'
)
SELECT partition_day, click_id AS gclid, ts_us AS timestampMicros
FROM seen_touches ANTI JOIN (SELECT strftime(run_date, '%Y%m%d') AS partition_day, user_id FROM suppressed)
                  USING (partition_day, user_id)
WHERE partition_day BETWEEN '20240410' AND '20240412'
