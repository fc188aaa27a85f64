-- A table called folds says which documents are held out. The empty text stands for the end token.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, '')) AS token
    FROM {{lowered_documents}} JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       sum(log10((coalesce(uses, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
