SELECT user_id, signup_us, min(ts_us) AS first_us, max(ts_us) AS last_us, count(event_date) AS n_dated
FROM later_publishes ANTI JOIN (SELECT user_id FROM activations) USING (user_id)
GROUP BY ALL HAVING n_dated >= 2 AND last_us - first_us > 86400000000
