SELECT user_id, min(reported_users.partition_day) AS first_ledger_day,
       min(activations.partition_day) AS first_activation_day,
       CASE WHEN first_activation_day IS NULL THEN 'never_activated'
            WHEN first_ledger_day < first_activation_day THEN 'suppressed_early'
            ELSE 'earned' END AS status
FROM reported_users LEFT JOIN activations USING (user_id) GROUP BY user_id
