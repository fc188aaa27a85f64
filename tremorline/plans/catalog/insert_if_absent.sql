SELECT *, false AS inserted FROM {{stored_rows}}
UNION ALL
SELECT *, true FROM {{first_arrivals}} WHERE id NOT IN (SELECT id FROM earthquakes)
