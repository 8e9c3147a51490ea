WITH expected AS (
    SELECT DISTINCT partition_day, user_id
    FROM exported_conversions JOIN tracked ON gclid = click_id WHERE user_id IS NOT NULL
)
SELECT partition_day, user_id,
       CASE WHEN stored.user_id IS NULL THEN 'missing'
            WHEN expected.user_id IS NULL THEN 'extra'
            ELSE 'both' END AS status
FROM expected FULL JOIN (SELECT DISTINCT * FROM reported_users) stored USING (partition_day, user_id)
