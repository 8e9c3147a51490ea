SELECT click_id, count(*) FILTER (NOT is_valid) AS anonymous_rows,
       count(*) FILTER (NOT is_valid AND is_publish) AS anonymous_publishes,
       count(DISTINCT tracked.user_id) FILTER (is_valid) AS n_users,
       CASE WHEN n_users = 1 THEN min(tracked.user_id) FILTER (is_valid) END AS user_id
FROM tracked WHERE click_id <> '' GROUP BY click_id HAVING anonymous_rows > 0
