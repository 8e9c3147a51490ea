-- The users that activation_propensity scores, and what became of them.
SELECT user_id, coalesce(count(event_date) >= 2 AND max(ts_us) - min(ts_us) > 86400000000, false) AS label
FROM signups
LEFT JOIN (FROM later_publishes WHERE ts_us - signup_us <= 604800000000) USING (user_id, signup_date)
WHERE signup_date BETWEEN '2024-04-01' AND '2024-04-14' GROUP BY user_id
