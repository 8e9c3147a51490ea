SELECT 'primary' AS output, partition_day, gclid AS id, timestampMicros FROM primary_shard
UNION ALL SELECT 'ledger', partition_day, user_id, NULL FROM ledger_shard
UNION ALL SELECT 'primary', partition_day, gclid, timestampMicros
          FROM exported_conversions WHERE partition_day <> '20240410'
UNION ALL SELECT 'ledger', partition_day, user_id, NULL FROM reported_users WHERE partition_day <> '20240410'
