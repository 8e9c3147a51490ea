SELECT from_activity, to_activity, count(*) AS n_steps, count(DISTINCT user_id) AS n_users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_activity) AS share
FROM (SELECT user_id, activity AS from_activity,
             lead(activity) OVER (PARTITION BY user_id ORDER BY ts_us, activity) AS to_activity
      FROM (SELECT DISTINCT user_id, ts_us, activity FROM usable WHERE activity IS NOT NULL))
GROUP BY from_activity, to_activity
