SELECT click_id, user_id, first(loaded_us ORDER BY loaded_us NULLS FIRST) AS loaded_us
FROM tracked WHERE click_id IS NOT NULL AND user_id IS NOT NULL GROUP BY click_id, user_id
