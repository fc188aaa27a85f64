SELECT grouping(network, e.magnitude_category, e.depth_category)::INTEGER AS level, coalesce(network, '*') AS net,
       coalesce(e.magnitude_category, '*') AS magnitude_category, coalesce(e.depth_category, '*') AS depth_category,
       count(*) AS events, count(*) - count(finite_magnitude) AS unrated,
       count(*) FILTER (tsunami = 1) AS tsunami_events, avg(finite_magnitude) AS mean_magnitude
FROM {{stored_events}} AS e
GROUP BY CUBE (network, e.magnitude_category, e.depth_category)
HAVING events > 0
