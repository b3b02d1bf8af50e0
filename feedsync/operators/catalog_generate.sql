-- Every monthly file each run config asks for, before any limit, in catalog order.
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
)
SELECT run_id, seq, data_type, year, month FROM seqd
