SELECT partition_day, region, count(*) AS n_rows, count(*) FILTER (is_signup) AS n_signups,
       count(*) FILTER (is_publish) AS n_publishes, count(*) - count(click_id) AS n_null_clicks
FROM window_rows GROUP BY partition_day, region
