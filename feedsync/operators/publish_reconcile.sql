-- Each recorded upload under /srv/landing checked against trip-archive and the landing tree.
WITH l AS (
    SELECT rel_path, s3_key FROM (
        SELECT substr(local_path, length('/srv/landing/') + 1) AS rel_path, s3_key,
               row_number() OVER (PARTITION BY substr(local_path, length('/srv/landing/') + 1)
                                  ORDER BY recorded_at DESC, checksum DESC NULLS LAST, s3_key DESC) AS rn
        FROM upload_ledger_log WHERE starts_with(local_path, '/srv/landing/')) WHERE rn = 1
),
o AS (SELECT s3_key, arg_max(size, last_modified) AS size FROM bucket_objects WHERE bucket = 'trip-archive' GROUP BY s3_key)
SELECT l.rel_path, l.s3_key, o.size AS object_size, CAST(octet_length(f.body) AS BIGINT) AS file_length,
       CASE WHEN o.s3_key IS NULL THEN 'missing_object'
            WHEN f.rel_path IS NOT NULL AND octet_length(f.body) <> o.size THEN 'size_mismatch'
            ELSE 'ok' END AS state
FROM l LEFT JOIN o ON o.s3_key = l.s3_key LEFT JOIN landing_files f ON f.rel_path = l.rel_path
