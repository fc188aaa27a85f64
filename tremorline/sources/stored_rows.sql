-- DuckDB drops conditions that a Parquet file's minima and maxima seem to settle, but those leave NaN out.
-- Multiplying by one keeps every value and hides them; the other *_rows statements do the same.
SELECT * REPLACE (
    magnitude * 1 AS magnitude, longitude * 1 AS longitude, latitude * 1 AS latitude, depth * 1 AS depth,
    gap * 1 AS gap, dmin * 1 AS dmin, rms * 1 AS rms, cdi * 1 AS cdi, mmi * 1 AS mmi,
    make_timestamp(epoch_us(created_at)) AS created_at
)
FROM earthquakes
