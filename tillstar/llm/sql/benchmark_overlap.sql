WITH doc AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents),
item AS (
  SELECT item_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
  FROM benchmark WHERE size > 0 AND text IS NOT NULL),
item_window AS (
  SELECT DISTINCT item_id, size,
    unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
  FROM item),
doc_word AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM doc),
doc_ahead AS (
  SELECT doc_id, place,
    list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
  FROM doc_word),
doc_window AS (
  SELECT doc_id, place, size, array_to_string(ahead[1:size], ' ') AS passage
  FROM doc_ahead JOIN (SELECT DISTINCT size FROM item) ON size <= len(ahead)),
hit AS (
  SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
  FROM doc_window JOIN item_window USING (size, passage)),
total AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
  FROM hit GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(items, '')) AS items_sha256, total.n_hit IS NOT NULL AS contaminated
FROM doc LEFT JOIN total USING (doc_id)
