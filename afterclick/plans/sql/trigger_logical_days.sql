SELECT message_id, partition_day,
       CASE WHEN partition_day IS NULL AND is_relative THEN 'bad_zone'
            WHEN partition_day IS NULL THEN 'bad_day'
            WHEN row_number() OVER (PARTITION BY partition_day ORDER BY published_at, message_id) = 1 THEN 'first'
            ELSE 'rerun' END AS status
FROM resolved_triggers
