-- Landing files whose bytes equal another file's.
WITH d AS (SELECT rel_path, sha256(body) AS checksum, body FROM landing_files),
g AS (SELECT body, count(*) AS copies FROM d GROUP BY body HAVING count(*) >= 2)
SELECT d.rel_path, d.checksum, CAST(g.copies AS BIGINT) AS copies FROM d JOIN g ON g.body = d.body
