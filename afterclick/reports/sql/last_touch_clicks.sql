SELECT user_id, click_id, ts_us, n_rows FROM touches WHERE partition_day = '20240410'
