-- Leftover partial downloads and backups, and whether the main file exists.
WITH k AS (
    SELECT rel_path, CAST(octet_length(body) AS BIGINT) AS length,
           CASE WHEN suffix(rel_path, '.download.tmp') THEN 'temp' WHEN suffix(rel_path, '.old') THEN 'backup' END AS kind
    FROM landing_files
),
p AS (
    SELECT *, CASE WHEN kind = 'temp' THEN left(rel_path, length(rel_path) - length('.download.tmp'))
                   ELSE left(rel_path, length(rel_path) - length('.old')) END AS "primary"
    FROM k WHERE kind IS NOT NULL
)
SELECT rel_path, kind, "primary", "primary" IN (SELECT rel_path FROM landing_files) AS primary_exists, length FROM p
