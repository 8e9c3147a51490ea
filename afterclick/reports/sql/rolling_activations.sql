SELECT partition_day, user_id, click_id, ts_us FROM touches
