SELECT user_id,
       CASE WHEN user_id IN (FROM earlier_ledger) THEN 'already_reported'
            WHEN signup_us IS NULL THEN 'no_signup'
            WHEN last_us IS NULL THEN 'no_publish'
            WHEN n_dated < 2 THEN 'too_few'
            WHEN last_us - first_us <= 86400000000 THEN 'too_close'
            WHEN count(click_id) FILTER (ts_us = last_us) = 0 THEN 'exported_without_click'
            ELSE 'exported' END AS decision
FROM judged_rows WHERE partition_day = '20240410' GROUP BY user_id, signup_us, first_us, last_us, n_dated
