SELECT partition_day, Microsoft_Click_ID, Conversion_Time FROM secondary_shards
