WITH ages AS (
    SELECT (coalesce(reached_us, (SELECT max(ts_us) FROM tracked)) - signup_us) // 86400000000 AS age_days, reached_us
    FROM signups LEFT JOIN goals USING (user_id)
)
SELECT *, 1 - product(1 - reached / at_risk) OVER (ORDER BY age_days) AS share_reached
FROM (SELECT age_days, CAST(sum(count(*)) OVER (ORDER BY age_days DESC) AS BIGINT) AS at_risk,
             count(reached_us) AS reached, count(*) - count(reached_us) AS censored
      FROM ages GROUP BY age_days)
