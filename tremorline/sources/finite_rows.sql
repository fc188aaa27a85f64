-- The rows of a table called written, as a database holds them: with null for NaN and infinity.
SELECT * REPLACE (
    if(isfinite(magnitude), magnitude, NULL) AS magnitude,
    if(isfinite(longitude), longitude, NULL) AS longitude,
    if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(depth), depth, NULL) AS depth,
    if(isfinite(gap), gap, NULL) AS gap,
    if(isfinite(dmin), dmin, NULL) AS dmin,
    if(isfinite(rms), rms, NULL) AS rms,
    if(isfinite(cdi), cdi, NULL) AS cdi,
    if(isfinite(mmi), mmi, NULL) AS mmi
)
FROM written
