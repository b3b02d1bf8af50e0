-- Catalogued months per data type and year: available, landed, published, known missing.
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
e AS (SELECT DISTINCT data_type, year, month, url, rel_path FROM entries)
SELECT data_type, year, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE url IN (SELECT url FROM origin_files WHERE http_status = 200)) AS BIGINT) AS available,
       CAST(count(*) FILTER (WHERE rel_path IN (SELECT rel_path FROM landing_files)) AS BIGINT) AS landed,
       CAST(count(*) FILTER (WHERE rel_path IN (SELECT substr(local_path, length('/srv/landing/') + 1) FROM upload_ledger_log
                                               WHERE starts_with(local_path, '/srv/landing/'))) AS BIGINT) AS published,
       CAST(count(*) FILTER (WHERE url IN (SELECT line FROM missing_lines WHERE starts_with(line, 'http'))) AS BIGINT) AS known_missing
FROM e GROUP BY data_type, year
