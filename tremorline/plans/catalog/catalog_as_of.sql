SELECT *
FROM {{revision_history}}
WHERE valid_from_ms <= epoch_ms(TIMESTAMP '2024-01-24')
QUALIFY version = max(version) OVER (PARTITION BY id)
