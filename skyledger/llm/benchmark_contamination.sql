WITH texts AS (
  SELECT row_number() OVER () AS text_no, doc_id, item_id,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), ahead AS (
  SELECT doc_id, item_id, start, list(word) OVER thirteen AS next_words
  FROM (SELECT text_no, doc_id, item_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
  WINDOW thirteen AS (PARTITION BY text_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), windows AS (
  SELECT item_id, len(next_words) AS width, next_words AS phrase FROM ahead WHERE doc_id IS NULL AND (start = 0 OR width = 13)
), places AS (
  SELECT doc_id, start, width, next_words[:width] AS phrase FROM ahead, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
  SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM places JOIN windows USING (phrase, width)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
