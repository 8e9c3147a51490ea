SELECT partition_day, goal, count(*) AS n_users
FROM (SELECT partition_day, activity AS goal
      FROM judged_rows WHERE activity IS NOT NULL AND ts_us > signup_us
      GROUP BY partition_day, activity, user_id
      HAVING count(event_date) >= 2 AND max(ts_us) - min(ts_us) > 86400000000)
GROUP BY ALL
