WITH RECURSIVE parents AS (
    SELECT user_id, nullif(first(owner ORDER BY ts_us, click_id), user_id) AS parent_id
    FROM (SELECT *, first(user_id) OVER (PARTITION BY click_id ORDER BY ts_us, user_id) AS owner
          FROM usable WHERE click_id <> '')
    GROUP BY user_id
), chains AS (
    SELECT user_id, parent_id, user_id AS root_id, CAST(0 AS BIGINT) AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT parents.user_id, parents.parent_id, root_id, depth + 1
    FROM parents JOIN chains ON parents.parent_id = chains.user_id
)
SELECT * FROM chains
