WITH alone AS (
    SELECT DISTINCT partition_day, user_id
    FROM (SELECT *, min(ts_us) FILTER (is_signup) OVER (PARTITION BY partition_day, user_id, region) AS signup_us
          FROM window_rows)
    WHERE is_publish AND ts_us > signup_us
    GROUP BY partition_day, user_id, region HAVING count(event_date) >= 2 AND max(ts_us) - min(ts_us) > 86400000000
)
SELECT partition_day, user_id, string_agg(DISTINCT region, ',' ORDER BY region) AS regions,
       count(alone.user_id) = 0 AS needs_merge
FROM activated_rows LEFT JOIN alone USING (partition_day, user_id)
GROUP BY partition_day, user_id HAVING count(DISTINCT region) > 1
