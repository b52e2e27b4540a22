-- Lower-case ASCII word pieces of each document.
WITH docs AS (
  SELECT sha256(text) AS text_id, text FROM (
    SELECT DISTINCT q.object.value AS text FROM quad_store q
    WHERE q.object.kind = 'literal' AND q.object.lang = 'en'))
SELECT text_id, regexp_extract_all(lower(text), '[A-Za-z0-9_]{2,}') AS tokens FROM docs
