SELECT DISTINCT user_id, ts_us, activity, click_id, event_date, request FROM usable
