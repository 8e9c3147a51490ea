SELECT Microsoft_Click_ID, max(Conversion_Time) AS Conversion_Time,
       min(partition_day) AS first_day, max(partition_day) AS last_day
FROM secondary_shards
WHERE epoch_us(strptime(partition_day, '%Y%m%d') + INTERVAL 19 HOUR) < (SELECT max(ts_us) FROM usable)
GROUP BY Microsoft_Click_ID
