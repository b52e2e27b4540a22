-- Per host: fetches by outcome and bytes received with status 200.
WITH f AS (SELECT DISTINCT * FROM crawl_fetches)
SELECT host, count(*) AS n_fetches,
       count(*) FILTER (WHERE http_status = 200) AS n_ok,
       count(*) FILTER (WHERE http_status IN (301, 302)) AS n_redirects,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status NOT IN (200, 301, 302)) AS n_failed,
       count(*) FILTER (WHERE http_status IS NULL) AS n_no_response,
       CAST(coalesce(sum(content_length) FILTER (WHERE http_status = 200), 0) AS BIGINT) AS bytes_ok
FROM f GROUP BY host
