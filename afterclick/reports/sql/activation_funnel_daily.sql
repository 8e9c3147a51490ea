WITH users AS (
    SELECT DISTINCT partition_day, user_id, signup_us, first_us, last_us, n_dated FROM judged_rows
), firsts AS (
    SELECT user_id, min(partition_day) AS partition_day FROM activations GROUP BY user_id
)
SELECT partition_day, count(*) AS seen, count(signup_us) AS signed_up, count(first_us) AS published,
       count(*) FILTER (n_dated >= 2) AS repeated,
       count(*) FILTER (n_dated >= 2 AND last_us - first_us > 86400000000) AS activated,
       count(firsts.user_id) AS newly_activated
FROM users LEFT JOIN firsts USING (user_id, partition_day) GROUP BY partition_day
