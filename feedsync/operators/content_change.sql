-- Fetched 200 answers compared with the file on disk.
WITH runs AS (
    SELECT run_id, started_at, data_root, max_entries, mode, overwrite, delete_after_upload, bucket,
           coalesce(mode = 'full', false) AS is_full,
           CASE WHEN types IS NULL OR len(types) = 0 THEN ['fhv', 'fhvhv', 'green', 'yellow']
                ELSE list_distinct(list_filter(types, lambda t: t IS NOT NULL)) END AS tlist,
           CASE WHEN from_year IS NULL OR from_year = 0 THEN 2009 ELSE from_year END AS fy,
           CASE WHEN to_year IS NULL OR to_year = 0 THEN CAST(year(started_at) AS INTEGER) ELSE to_year END AS ty
    FROM sync_runs
),
cat AS (
    SELECT r.run_id, r.data_root, r.is_full, r.max_entries, t.data_type,
           CAST(y.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month
    FROM runs r, unnest(r.tlist) AS t(data_type), generate_series(r.fy, r.ty) AS y(year), generate_series(1, 12) AS m(month)
),
seqd AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY data_type, year, month) - 1 AS BIGINT) AS seq FROM cat
),
lim AS (
    SELECT * FROM seqd
    WHERE max_entries IS NULL OR max_entries = 0 OR (max_entries < 0 AND seq < 1) OR (max_entries > 0 AND seq < max_entries)
),
entries AS (
    SELECT *, printf('%s_tripdata_%04d-%02d.parquet', data_type, year, month) AS filename,
           data_type || '/' || printf('%s_tripdata_%04d-%02d.parquet', data_type, year, month) AS rel_path,
           'https://cdn.tripfeeds.example/trip-data/' || printf('%s_tripdata_%04d-%02d.parquet', data_type, year, month) AS url
    FROM lim
),
km AS (SELECT DISTINCT line AS url FROM missing_lines WHERE starts_with(line, 'http')),
ledger AS (
    SELECT url, checksum, saved_at FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY saved_at DESC, checksum DESC NULLS LAST) AS rn
        FROM fetch_ledger_log) WHERE rn = 1
),
pub AS (
    SELECT DISTINCT r.data_root, substr(u.local_path, length(r.data_root) + 2) AS rel_path
    FROM (SELECT DISTINCT data_root FROM sync_runs) r
    JOIN upload_ledger_log u ON starts_with(u.local_path, r.data_root || '/')
),
plan AS (
    SELECT e.*,
           (k.url IS NOT NULL) AS is_km,
           (l.url IS NOT NULL AND NOT e.is_full) AS in_ledger,
           (f.rel_path IS NOT NULL) AS on_disk,
           (p.rel_path IS NOT NULL) AS published
    FROM entries e
    LEFT JOIN km k ON k.url = e.url
    LEFT JOIN ledger l ON l.url = e.url
    LEFT JOIN (SELECT DISTINCT rel_path FROM landing_files) f ON f.rel_path = e.rel_path
    LEFT JOIN pub p ON p.data_root = e.data_root AND p.rel_path = e.rel_path
),
decided AS (
    SELECT *,
           CASE WHEN is_km THEN 'known_missing'
                WHEN in_ledger AND on_disk THEN 'already_landed'
                WHEN published THEN 'already_published'
                ELSE 'fetch' END AS decision,
           (NOT is_km AND in_ledger AND NOT on_disk) AS stale
    FROM plan
),
ok AS (
    SELECT DISTINCT d.url, d.rel_path, sha256(coalesce(o.body, ''::BLOB)) AS checksum
    FROM decided d JOIN origin_files o ON o.url = d.url
    WHERE d.decision = 'fetch' AND o.http_status = 200
)
SELECT ok.url, ok.rel_path, ok.checksum,
       CASE WHEN f.rel_path IS NULL THEN 'new' WHEN sha256(f.body) <> ok.checksum THEN 'changed' ELSE 'unchanged' END AS outcome
FROM ok LEFT JOIN landing_files f ON f.rel_path = ok.rel_path
