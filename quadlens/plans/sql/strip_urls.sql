-- Documents with every URL removed (case-sensitive schemes).
WITH docs AS (
  SELECT sha256(text) AS text_id, text FROM (
    SELECT DISTINCT q.object.value AS text FROM quad_store q
    WHERE q.object.kind = 'literal' AND q.object.lang = 'en'))
SELECT text_id, regexp_replace(text, '(https?|file|ftp|gopher|telnet)://[A-Za-z0-9_#$%&()+,\-./:;<=?@~]*', '', 'g') AS text FROM docs
