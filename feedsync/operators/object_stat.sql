-- The trip-archive object of every key the upload ledger names.
WITH k AS (SELECT DISTINCT s3_key FROM upload_ledger_log),
o AS (SELECT s3_key, arg_max(size, last_modified) AS size, arg_max(etag, last_modified) AS etag, max(last_modified) AS last_modified
      FROM bucket_objects WHERE bucket = 'trip-archive' GROUP BY s3_key)
SELECT k.s3_key, o.s3_key IS NOT NULL AS found, o.size, o.etag, o.last_modified FROM k LEFT JOIN o ON o.s3_key = k.s3_key
