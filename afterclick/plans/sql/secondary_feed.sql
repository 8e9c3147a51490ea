SELECT * EXCLUDE (partition_day) FROM secondary_shards WHERE partition_day = '20240410'
