SELECT id, bool_or(offers.from_url) AS from_url, bool_or(NOT offers.from_url) AS from_click,
       count(DISTINCT user_id) AS n_users, coalesce(id IN (SELECT gclid FROM primary_shard), false) AS in_primary
FROM offers WHERE partition_day = '20240410' GROUP BY id
