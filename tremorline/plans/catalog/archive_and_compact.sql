SELECT if(created_at < TIMESTAMP '2024-01-24', 'archive', 'live') AS tier, created_at::DATE AS created_date,
       count(*) AS events, count(DISTINCT id) AS distinct_ids, min(id) AS min_id, max(id) AS max_id,
       sum(coalesce(sig, 0))::BIGINT AS sig_sum
FROM {{stored_rows}}
GROUP BY ALL
