SELECT user_id, signup_us, min(ts_us) AS first_us, max(ts_us) AS last_us, count(event_date) AS n_dated,
       CASE WHEN n_dated >= 2 AND last_us - first_us > 86400000000 THEN 'activated'
            WHEN first_us IS NOT NULL THEN 'publishing'
            ELSE 'signed_up' END AS stage
FROM signups LEFT JOIN (FROM later_publishes WHERE ts_us - signup_us <= 604800000000) USING (user_id, signup_us)
GROUP BY user_id, signup_us
