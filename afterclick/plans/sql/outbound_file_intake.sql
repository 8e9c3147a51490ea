SELECT line_id, api, env, partition_day, status,
       CASE WHEN status = 'ok' THEN gclid END AS gclid,
       CASE WHEN status = 'ok' THEN timestampMicros END AS timestampMicros,
       CASE WHEN status = 'ok' THEN floodlightActivityId END AS floodlightActivityId
FROM classified_lines
