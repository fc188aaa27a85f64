WITH parted AS (SELECT *, coalesce(net, '') AS part FROM {{stored_rows}})
SELECT part AS net, * EXCLUDE (part) FROM {{frequency_law}}
