-- Every key's rows and its region's total, which approx_heavy_keys estimates for the heavy ones.
SELECT region, key_kind, key_value, count(*), any_value(total)
FROM (SELECT region, unnest(['user', 'click']) AS key_kind, unnest([user_id, click_id]) AS key_value, total
      FROM (SELECT *, count(*) OVER (PARTITION BY region) AS total FROM tracked))
WHERE key_value IS NOT NULL GROUP BY ALL
