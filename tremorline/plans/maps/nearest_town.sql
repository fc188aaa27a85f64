WITH nearest AS (
    SELECT id, min(struct_pack(km, town_id)) AS best FROM {{town_distances}} GROUP BY id
)
SELECT id, town_id, name AS town, best.km AS distance_km
FROM {{stored_rows}} LEFT JOIN nearest USING (id) LEFT JOIN towns ON town_id = best.town_id
