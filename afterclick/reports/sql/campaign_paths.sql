-- Each user's outcome and campaign touches, in order: the paths behind campaign_removal_effects.
SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM activations), ts_us, campaignId
FROM usable WHERE campaignId IS NOT NULL ORDER BY ALL
