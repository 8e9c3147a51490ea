-- Starting from every user without a smaller neighbour, walk all links. The smallest start that reaches a user wins.
WITH RECURSIVE spokes AS (
    SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY click_id) AS hub
    FROM tracked WHERE is_valid AND click_id <> ''
), links(here, there) AS (
    SELECT user_id, hub FROM spokes UNION SELECT hub, user_id FROM spokes
), reached(start, user_id) AS (
    SELECT user_id, user_id FROM tracked ANTI JOIN (FROM spokes WHERE hub < user_id) USING (user_id) WHERE is_valid
    UNION
    SELECT start, there FROM reached JOIN links ON user_id = here WHERE there > start
)
SELECT user_id, min(start) AS cluster_id, count(*) OVER (PARTITION BY min(start)) AS cluster_size
FROM reached GROUP BY user_id
