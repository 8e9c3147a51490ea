SELECT partition_day, user_id, CASE WHEN ts_us IS NULL THEN 'missed' ELSE 'mistimed' END AS impact,
       last_us AS true_us, ts_us AS seen_us
FROM activations LEFT JOIN seen_activations USING (partition_day, user_id)
WHERE last_us IS DISTINCT FROM ts_us
