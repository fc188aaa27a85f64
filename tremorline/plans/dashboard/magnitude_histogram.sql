WITH measured AS (SELECT magnitude AS x FROM {{stored_rows}} WHERE isfinite(magnitude))
SELECT * FROM {{value_histogram}}
