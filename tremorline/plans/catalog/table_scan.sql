SELECT *, created_at::DATE AS created_date FROM {{stored_rows}} WHERE created_at >= TIMESTAMP '2024-01-24'
