WITH RECURSIVE texts AS (
  SELECT doc_id,
         regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
  FROM (SELECT doc_id, n_words, unnest(words) AS word, unnest(range(n_words)) AS start FROM (SELECT *, len(words) AS n_words FROM texts))
  WINDOW five AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY start = 0 OR start + 5 <= n_words
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
  SELECT src, dst
  FROM (SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
  JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
  WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION
  SELECT doc_id, dst FROM reachable JOIN links ON src = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
