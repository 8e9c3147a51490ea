SELECT DISTINCT user_id, signup_us, first_us, last_us, n_dated
FROM judged_rows WHERE partition_day = '20240410' AND n_dated >= 2
