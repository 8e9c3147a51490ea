SELECT 'CM' AS api, 'prod' AS env, partition_day, gclid, timestampMicros,
       '{' || concat_ws(',', '"gclid":' || to_json(gclid), '"timestampMicros":' || timestampMicros) || '}' AS line
FROM exported_conversions
