-- Compares every pair of documents that share a shingle, so it suits small tables only.
WITH RECURSIVE doc AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
word AS (
  SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM doc),
shingle AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM word QUALIFY place <= greatest(size - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingle),
link AS (
  SELECT a.doc_id AS origin, b.doc_id AS target
  FROM sized a JOIN sized b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, target FROM reach JOIN link ON reached = origin)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
  doc_id = min(reached) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
