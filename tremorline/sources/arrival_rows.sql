SELECT * REPLACE (
    magnitude * 1 AS magnitude, longitude * 1 AS longitude, latitude * 1 AS latitude, depth * 1 AS depth,
    gap * 1 AS gap, dmin * 1 AS dmin, rms * 1 AS rms, cdi * 1 AS cdi, mmi * 1 AS mmi,
    make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp
)
FROM quake_arrivals
