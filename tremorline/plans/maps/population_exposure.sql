SELECT id, magnitude, count(town_id) AS towns_100km,
       sum(if(km <= 25 AND population > 0, population, 0))::BIGINT AS people_25km,
       sum(if(km <= 50 AND population > 0, population, 0))::BIGINT AS people_50km,
       sum(if(population > 0, population, 0))::BIGINT AS people_100km
FROM {{stored_events}}
LEFT JOIN (SELECT * FROM {{town_distances}} WHERE km <= 100) USING (id)
WHERE located AND magnitude BETWEEN 4 AND 10
GROUP BY ALL
