-- Term frequencies in 2^20 Java-hash buckets.
WITH docs AS (
  SELECT sha256(text) AS text_id, text FROM (
    SELECT DISTINCT q.object.value AS text FROM quad_store q
    WHERE q.object.kind = 'literal' AND q.object.lang = 'en')),
tok AS (
  SELECT text_id,
         list_filter(
           regexp_extract_all(
             regexp_replace(lower(text),
                            '(https?|file|ftp|gopher|telnet)://[A-Za-z0-9_#$%&()+,\-./:;<=?@~]*', '', 'g'),
             '[A-Za-z0-9_]{2,}'),
           lambda w: NOT list_contains(['a', 'able', 'about', 'across', 'after', 'all', 'almost', 'also', 'am', 'among', 'an', 'and', 'any', 'are', 'as', 'at', 'be', 'because', 'been', 'but', 'by', 'can', 'cannot', 'could', 'dear', 'did', 'do', 'does', 'either', 'else', 'ever', 'every', 'for', 'from', 'get', 'got', 'had', 'has', 'have', 'he', 'her', 'hers', 'him', 'his', 'how', 'however', 'i', 'if', 'in', 'into', 'is', 'it', 'its', 'just', 'least', 'let', 'like', 'likely', 'may', 'me', 'might', 'most', 'must', 'my', 'neither', 'no', 'nor', 'not', 'of', 'off', 'often', 'on', 'only', 'or', 'other', 'our', 'own', 'rather', 'said', 'say', 'says', 'she', 'should', 'since', 'so', 'some', 'than', 'that', 'the', 'their', 'them', 'then', 'there', 'these', 'they', 'this', 'tis', 'to', 'too', 'twas', 'us', 'wants', 'was', 'we', 'were', 'what', 'when', 'where', 'which', 'while', 'who', 'whom', 'why', 'will', 'with', 'would', 'yet', 'you', 'your'], w)) AS tokens
  FROM docs),
occ AS (SELECT text_id, unnest(tokens) AS word FROM tok),
hashed AS (
  SELECT text_id, word,
         list_reduce([CAST(0 AS BIGINT)] || list_transform(string_split(word, ''), lambda c: CAST(unicode(c) AS BIGINT)),
                     lambda h, c: (h * 31 + c) % 4294967296) AS h
  FROM occ),
tf AS (
  SELECT text_id,
         CAST((((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 1048576) + 1048576) % 1048576 AS INTEGER) AS bucket,
         count(*) AS tf
  FROM hashed GROUP BY 1, 2)
SELECT text_id, bucket, tf FROM tf
