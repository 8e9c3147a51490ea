SELECT partition_day, user_id, click_id, ts_us FROM touches
WHERE epoch_us(strptime(partition_day, '%Y%m%d') + INTERVAL 19 HOUR) < (SELECT max(ts_us) FROM usable)
