WITH firsts AS (
    SELECT user_id, min(partition_day) AS partition_day FROM activations GROUP BY user_id
), paths AS (
    SELECT campaignId, row_number() OVER (PARTITION BY user_id ORDER BY ts_us, campaignId) AS step,
           count(*) OVER (PARTITION BY user_id) AS n_steps
    FROM firsts
    LEFT JOIN (SELECT DISTINCT partition_day, user_id, ts_us, campaignId
               FROM activated_rows WHERE ts_us <= last_us AND campaignId IS NOT NULL) USING (user_id, partition_day)
)
SELECT campaignId, count(*) FILTER (step = 1) AS first_touch, count(*) FILTER (step = n_steps) AS last_touch,
       sum(1 / n_steps) AS linear_credit
FROM paths GROUP BY campaignId
