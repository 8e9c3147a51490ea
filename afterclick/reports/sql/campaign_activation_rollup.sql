WITH users AS (
    SELECT region, campaignId, deviceSegment, user_id IN (SELECT user_id FROM activations) AS activated
    FROM usable WHERE is_signup
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id ORDER BY ts_us, region, campaignId NULLS LAST, deviceSegment NULLS LAST)
)
SELECT CAST(3 - grouping(region) - grouping(campaignId) - grouping(deviceSegment) AS INTEGER) AS level,
       region, campaignId, deviceSegment, count(*) AS n_users, count(*) FILTER (activated) AS n_activated,
       n_activated / n_users AS activation_rate
FROM users GROUP BY ROLLUP (region, campaignId, deviceSegment) HAVING n_users > 0
