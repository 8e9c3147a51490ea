SELECT 'primary' AS output, partition_day, gclid AS id, timestampMicros, NULL AS Conversion_Time FROM primary_shard
UNION ALL SELECT 'ledger', partition_day, user_id, NULL, NULL FROM ledger_shard
UNION ALL SELECT 'secondary', partition_day, Microsoft_Click_ID, NULL, Conversion_Time
          FROM secondary_shards WHERE partition_day = '20240410'
