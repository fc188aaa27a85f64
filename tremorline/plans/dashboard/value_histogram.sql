-- The histogram of column x of a table called measured.
WITH binned AS (
    SELECT x, (SELECT {{bin_width}} FROM (SELECT max(x) - min(x) AS span FROM measured)) AS step FROM measured
)
SELECT floor(x / step + 1e-9)::BIGINT AS bin, bin * step AS bin_start, (bin + 1) * step AS bin_end, count(*) AS events
FROM binned
GROUP BY bin, step
