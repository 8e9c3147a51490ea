SELECT * EXCLUDE (partition_day) REPLACE (nullif(Microsoft_Click_ID, '') AS Microsoft_Click_ID)
FROM secondary_shards WHERE partition_day = '20240410'
