-- The counts that user_segments clusters.
SELECT user_id, count(*) AS n_rows, count(*) FILTER (is_publish) AS n_publishes,
       count(DISTINCT utc_date) AS n_days, count(DISTINCT click_id) AS n_click_ids
FROM usable GROUP BY user_id
