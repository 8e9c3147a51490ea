WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, activated) AS cohort_users
    FROM (SELECT user_id, strftime(date_trunc('week', signup_date), '%Y%m%d') AS cohort_week,
                 user_id IN (SELECT user_id FROM activations) AS activated
          FROM signups)
)
SELECT cohort_week, activated, (ts_us - signup_us) // 604800000000 AS week_number,
       count(DISTINCT user_id) AS publishing_users, cohort_users, publishing_users / cohort_users AS retention
FROM members JOIN later_publishes USING (user_id) GROUP BY cohort_week, activated, week_number, cohort_users
