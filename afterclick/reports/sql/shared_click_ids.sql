SELECT click_id, count(DISTINCT user_id) AS n_users, count(*) AS n_rows,
       count(DISTINCT user_id) FILTER (user_id NOT IN (SELECT user_id FROM reported_users)) AS n_unreported,
       coalesce(click_id IN (SELECT gclid FROM exported_conversions), false) AS exported
FROM tracked WHERE user_id IS NOT NULL AND click_id IS NOT NULL GROUP BY click_id HAVING n_users >= 2
