-- Error type and detail of every failed origin answer and of catalog URLs without one.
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
failed AS (
    SELECT url, http_status, failure FROM origin_files WHERE http_status IS NULL OR http_status <> 200
    UNION ALL
    SELECT DISTINCT url, 404, NULL FROM entries WHERE url NOT IN (SELECT url FROM origin_files)
),
typed AS (
    SELECT *, CASE WHEN http_status = 404 THEN 'missing_file'
                   WHEN http_status IS NOT NULL THEN 'http_error'
                   WHEN failure IN ('ConnectionError', 'ReadTimeout', 'ConnectTimeout', 'Timeout', 'ChunkedEncodingError',
                                    'SSLError', 'ProxyError', 'TooManyRedirects') THEN 'network_error'
                   ELSE 'unknown' END AS error_type
    FROM failed
)
SELECT url, error_type,
       CASE WHEN error_type IN ('missing_file', 'http_error') THEN 'HTTP ' || http_status
            WHEN error_type = 'network_error' THEN failure
            ELSE 'Unexpected error: ' || failure END AS detail,
       error_type = 'missing_file' AS known_missing
FROM typed
