-- `suppressed` lists who is in the ledger at the start of each day. Its null user keeps the days going.
WITH RECURSIVE suppressed(run_date, user_id) AS (
    SELECT DATE '2024-04-03', user_id
    FROM (SELECT user_id FROM reported_users WHERE partition_day < '20240403' UNION SELECT NULL)
    UNION
    SELECT run_date + 1, user_id
    FROM (FROM suppressed
          UNION
          SELECT today.run_date, carrier.user_id
          FROM (SELECT DISTINCT run_date FROM suppressed) today
          JOIN touches ON touches.partition_day = strftime(today.run_date, '%Y%m%d')
          JOIN tracked carrier USING (click_id)
          ANTI JOIN suppressed ON suppressed.user_id = touches.user_id)
    WHERE run_date < DATE '2024-04-09'
), both_sides AS (
    SELECT partition_day, gclid, timestampMicros, true AS is_stored FROM exported_conversions
    UNION ALL
    SELECT partition_day, click_id, ts_us, false
    FROM touches ANTI JOIN (SELECT strftime(run_date, '%Y%m%d') AS partition_day, user_id FROM suppressed)
                 USING (partition_day, user_id)
)
SELECT partition_day, gclid, timestampMicros,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS new_rows
FROM both_sides WHERE partition_day BETWEEN '20240403' AND '20240409'
GROUP BY ALL HAVING stored_rows <> new_rows
