SELECT Microsoft_Click_ID,
       CASE WHEN old_time IS NULL THEN 'added' WHEN new_time IS NULL THEN 'removed' ELSE 'retimed' END AS change,
       old_time, new_time
FROM (SELECT Microsoft_Click_ID, max(Conversion_Time) FILTER (partition_day = '20240409') AS old_time,
             max(Conversion_Time) FILTER (partition_day = '20240410') AS new_time
      FROM secondary_shards GROUP BY Microsoft_Click_ID)
WHERE old_time IS DISTINCT FROM new_time
