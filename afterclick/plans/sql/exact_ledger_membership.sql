-- The answers that approx_ledger_filter approximates.
SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM reported_users WHERE partition_day < '20240410')
FROM tracked WHERE is_valid AND ts_us BETWEEN epoch_us(DATE '2024-04-03') AND epoch_us(DATE '2024-04-10')
