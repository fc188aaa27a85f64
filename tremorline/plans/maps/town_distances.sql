-- The distance from every located event to every located town.
SELECT a.id, b.town_id, b.name, b.population, {{great_circle_km}} AS km
FROM {{stored_events}} AS a
JOIN {{town_rows}} AS b ON a.located AND b.longitude BETWEEN -180 AND 180 AND b.latitude BETWEEN -90 AND 90
