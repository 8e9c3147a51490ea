-- The users that conversion_value_model values, and what they went on to publish.
SELECT user_id, count(*) FILTER (is_publish AND ts_us > epoch_us(DATE '2024-04-03')
                                 AND ts_us <= epoch_us(DATE '2024-04-17')) AS future_publishes
FROM activations JOIN usable USING (user_id) WHERE partition_day = '20240403' GROUP BY user_id
