WITH measured AS (SELECT depth AS x FROM {{stored_rows}} WHERE isfinite(depth))
SELECT * FROM {{value_histogram}}
