SELECT seen.snapshot_id, seen.feature_index, seen.cutoff_ms,
       CASE WHEN seen.reason IS NOT NULL THEN 'rejected' WHEN seen.is_fresh THEN 'published'
            ELSE 'dropped' END AS outcome
FROM {{flat_features}}
