WITH RECURSIVE placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS start, unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
    FROM placed
    WINDOW five_words AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY start <= greatest(n_words - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM sized own JOIN sized other ON own.shingle = other.shingle AND own.doc_id <> other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 5 * count(*) >= 4 * (own.size + other.size - count(*))
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON member = links.doc_id
)
SELECT doc_id, min(member) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
