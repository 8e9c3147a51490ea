SELECT region, strftime(utc_date, '%Y%m%d') AS event_day, count(*) AS n_rows,
       count(*) - count(user_id) AS null_users, count(*) FILTER (user_id = 'undefined') AS undefined_users,
       count(DISTINCT user_id) FILTER (is_valid) AS valid_users,
       count(*) - count(click_id) AS null_clicks, count(*) - count(event_date) AS null_dates,
       count(*) FILTER (NOT is_signup AND NOT is_publish
                        AND lower(regexp_replace(activity, '[^A-Za-z]', '', 'g'))
                            IN ('floodlightsignupcompleted', 'floodlightpublishcompleted')) AS near_miss_activities,
       count(*) FILTER (loaded_us - ts_us > 19 * 3600000000) AS late_rows
FROM tracked GROUP BY region, utc_date
