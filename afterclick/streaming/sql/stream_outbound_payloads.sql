SELECT line_id, api, env, partition_day, gclid, timestampMicros,
       cmAccountId, floodlightConfigurationId, floodlightActivityId, quantity
FROM classified_lines WHERE status = 'ok'
