WITH calendar AS (
    SELECT strftime(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)), '%Y%m%d') AS partition_day
    FROM (SELECT strptime(min(partition_day), '%Y%m%d') AS first_day, strptime(max(partition_day), '%Y%m%d') AS last_day
          FROM exported_conversions)
)
SELECT partition_day,
       (SELECT count(*) FROM resolved_triggers WHERE partition_day = calendar.partition_day) AS n_triggers,
       (SELECT count(*) FROM reported_users WHERE partition_day = calendar.partition_day) AS ledger_users
FROM calendar ANTI JOIN exported_conversions USING (partition_day)
