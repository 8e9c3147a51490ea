SELECT user_id, min(partition_day) AS first_day, max(partition_day) AS last_day, count(DISTINCT partition_day) AS n_days
FROM reported_users GROUP BY user_id
