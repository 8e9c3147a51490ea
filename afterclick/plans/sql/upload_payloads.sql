SELECT partition_day, gclid, timestampMicros, cmAccountId, floodlightConfigurationId, floodlightActivityId, quantity,
       NOT coalesce(idType = 'gclid' AND gclid IS NOT NULL, false) AS missing_id,
       '{' || concat_ws(',', '"gclid":' || to_json(gclid),
                             '"timestampMicros":' || timestampMicros,
                             '"floodlightConfigurationId":' || to_json(floodlightConfigurationId),
                             '"floodlightActivityId":' || to_json(floodlightActivityId),
                             '"quantity":' || quantity) || '}' AS payload
FROM (SELECT *, 'CM' AS api, 'prod' AS env FROM exported_conversions)
JOIN (SELECT api, env, cmAccountId, unnest(cmConfig, recursive := true) FROM upload_profiles) USING (api, env)
