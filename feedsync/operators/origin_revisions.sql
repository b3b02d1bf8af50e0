-- Landed data files whose origin answer was modified after they were landed.
WITH n AS (
    SELECT rel_path, modified_at, body, regexp_extract(rel_path, '[^/]*$') AS name FROM landing_files
),
d AS (
    SELECT rel_path, modified_at, body, 'https://cdn.tripfeeds.example/trip-data/' || name AS url FROM n
    WHERE regexp_full_match(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet')
      AND rel_path = regexp_extract(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 1) || '/' || name
)
SELECT d.rel_path, d.url, d.modified_at AS landed_at, o.last_modified AS revised_at, sha256(o.body) <> sha256(d.body) AS changed
FROM d JOIN origin_files o ON o.url = d.url
WHERE o.http_status = 200 AND o.last_modified > d.modified_at
