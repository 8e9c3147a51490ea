SELECT partition_day, gclid, timestampMicros,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS file_rows
FROM (SELECT partition_day, gclid, timestampMicros, true AS is_stored FROM exported_conversions
      UNION ALL SELECT partition_day, gclid, timestampMicros, false
                FROM parsed_lines WHERE is_regular AND timestampMicros IS NOT NULL)
GROUP BY ALL HAVING stored_rows <> file_rows
