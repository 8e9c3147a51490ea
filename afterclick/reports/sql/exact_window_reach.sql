-- The counts that approx_window_reach estimates.
SELECT partition_day, coalesce(region, 'all'), count(DISTINCT user_id), count(DISTINCT click_id)
FROM window_rows GROUP BY partition_day, ROLLUP (region)
