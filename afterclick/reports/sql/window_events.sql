SELECT region, user_id, ts_us, activity, click_id, event_date, request FROM window_rows WHERE partition_day = '20240410'
