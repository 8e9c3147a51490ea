WITH clickless AS (
    SELECT user_id, ts_us FROM touches GROUP BY user_id, ts_us HAVING count(click_id) = 0
), clicks AS (
    SELECT user_id, ts_us AS click_us, min(click_id) AS click_id FROM usable WHERE click_id IS NOT NULL GROUP BY ALL
)
SELECT clickless.user_id, ts_us, click_id, click_us
FROM clickless ASOF LEFT JOIN clicks ON clickless.user_id = clicks.user_id AND ts_us > click_us
