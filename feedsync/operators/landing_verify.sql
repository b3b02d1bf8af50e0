-- Whether each recorded landed file still has the recorded bytes.
WITH ledger AS (
    SELECT url, checksum, saved_at FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY saved_at DESC, checksum DESC NULLS LAST) AS rn
        FROM fetch_ledger_log) WHERE rn = 1
),
n AS (
    SELECT url, checksum AS ledger_checksum, substr(url, length('https://cdn.tripfeeds.example/trip-data/') + 1) AS name
    FROM ledger WHERE starts_with(url, 'https://cdn.tripfeeds.example/trip-data/')
),
e AS (
    SELECT url, ledger_checksum, regexp_extract(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 1) || '/' || name AS rel_path
    FROM n WHERE regexp_full_match(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet') AND strpos(name, '/') = 0
)
SELECT e.url, e.rel_path, e.ledger_checksum, sha256(f.body) AS disk_checksum,
       CASE WHEN f.rel_path IS NULL THEN 'missing' WHEN sha256(f.body) = e.ledger_checksum THEN 'ok' ELSE 'mismatch' END AS state
FROM e LEFT JOIN landing_files f ON f.rel_path = e.rel_path
