SELECT signup_day, n_users, n_reached,
       delays[(n_reached + 1) // 2] AS median_us, delays[(9 * n_reached + 9) // 10] AS p90_us
FROM (SELECT strftime(signup_date, '%Y%m%d') AS signup_day, count(*) AS n_users, count(reached_us) AS n_reached,
             list(reached_us - signup_us ORDER BY reached_us - signup_us NULLS LAST) AS delays
      FROM signups LEFT JOIN goals USING (user_id) GROUP BY signup_date)
