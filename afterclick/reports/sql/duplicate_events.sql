SELECT user_id, ts_us, activity, click_id, event_date, request,
       count(*) AS n_copies, count(DISTINCT region) AS n_regions
FROM tracked GROUP BY ALL HAVING n_copies >= 2
