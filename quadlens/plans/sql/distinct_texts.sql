-- Distinct English texts with their SHA-256 ids.
SELECT sha256(text) AS text_id, text
FROM (SELECT DISTINCT q.object.value AS text FROM quad_store q
      WHERE q.object.kind = 'literal' AND q.object.lang = 'en')
