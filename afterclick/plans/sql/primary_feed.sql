SELECT gclid, timestampMicros FROM primary_shard
