SELECT user_id, count(*) AS n_hits, min(export_day) AS first_export_day
FROM tracked
JOIN (SELECT gclid AS click_id, min(partition_day) AS export_day FROM exported_conversions GROUP BY 1) USING (click_id)
ANTI JOIN reported_users USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id
