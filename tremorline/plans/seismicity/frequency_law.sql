-- The magnitude-frequency law per value of column part in a table called parted.
WITH binned AS (
    SELECT part, floor(magnitude * 10 + 0.5 + 1e-9) / 10 AS level
    FROM parted
    WHERE event_type = 'earthquake' AND magnitude BETWEEN -2 AND 10
), fullest AS (
    SELECT part, level AS completeness
    FROM binned
    GROUP BY part, level
    QUALIFY row_number() OVER (PARTITION BY part ORDER BY count(*) DESC, level) = 1
)
SELECT part, count(*) AS events, completeness, count(*) FILTER (level >= completeness) AS complete_events,
       CASE WHEN complete_events >= 30
            THEN log10(exp(1)) / (avg(level) FILTER (level >= completeness) - completeness + 0.05) END AS b_value,
       log10(complete_events) + b_value * completeness AS a_value
FROM binned JOIN fullest USING (part)
GROUP BY part, completeness
