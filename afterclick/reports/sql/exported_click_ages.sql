SELECT CAST(floor((timestampMicros - click_us) / 86400000000) AS BIGINT) AS age_days,
       count(*) AS n_conversions, count(DISTINCT gclid) AS n_click_ids
FROM (SELECT *, (SELECT min(ts_us) FROM tracked WHERE click_id = gclid) AS click_us FROM exported_conversions)
WHERE gclid IS NOT NULL GROUP BY age_days
