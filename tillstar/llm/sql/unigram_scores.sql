-- The columns of language_model_scores that come from token counts. A space stands for the end.
WITH token AS (
  SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+'), ' ')) AS token
  FROM documents JOIN folds USING (doc_id)),
counted AS (SELECT token, count(*) AS uses FROM token WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
  (SELECT coalesce(sum(uses), 0) FROM counted)::BIGINT AS train_tokens,
  sum(log10((coalesce(uses, 0) + 1) / (SELECT coalesce(sum(uses), 0) + count(*) + 1 FROM counted)))
    AS base_score
FROM token LEFT JOIN counted USING (token)
GROUP BY doc_id, held_out
