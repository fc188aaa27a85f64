SELECT search_id, count(id) AS matches, max(magnitude) FILTER (isfinite(magnitude)) AS largest_magnitude,
       first(id ORDER BY timestamp DESC, id) FILTER (timestamp IS NOT NULL) AS latest_id
FROM {{search_rows}} AS s
LEFT JOIN {{stored_rows}} AS e ON {{matches_search}}
GROUP BY search_id
