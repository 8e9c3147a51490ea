SELECT user_id
FROM tracked JOIN exported_conversions ON click_id = gclid AND partition_day = '20240409'
GROUP BY user_id HAVING user_id IS NOT NULL
