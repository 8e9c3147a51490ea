SELECT user_id, url_id, ts_us FROM activated_rows WHERE partition_day = '20240410' AND url_id IS NOT NULL
