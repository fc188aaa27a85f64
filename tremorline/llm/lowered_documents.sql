-- Every document with A to Z lower-cased and null as the empty text, and the words of that.
SELECT doc_id,
       translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
       regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
FROM documents
