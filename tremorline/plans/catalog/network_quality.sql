SELECT coalesce(net, '') AS net, count(*) AS events, count(*) FILTER (lower(status) = 'reviewed') AS reviewed,
       events - count(nst) FILTER (isfinite(gap) AND isfinite(dmin) AND isfinite(rms)) AS incomplete,
       median(nst::DOUBLE) AS median_nst, median(gap) FILTER (isfinite(gap)) AS median_gap,
       median(dmin) FILTER (isfinite(dmin)) AS median_dmin, median(rms) FILTER (isfinite(rms)) AS median_rms
FROM {{stored_rows}}
GROUP BY 1
