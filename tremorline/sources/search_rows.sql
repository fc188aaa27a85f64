SELECT * REPLACE (
    min_magnitude * 1 AS min_magnitude, max_magnitude * 1 AS max_magnitude,
    west * 1 AS west, south * 1 AS south, east * 1 AS east, north * 1 AS north
)
FROM saved_searches
