-- Objects of trip-archive left after deleting those under 'data/' that no upload-ledger row names.
SELECT s3_key, arg_max(size, last_modified) AS size
FROM bucket_objects
WHERE bucket = 'trip-archive'
  AND NOT (starts_with(s3_key, 'data/') AND s3_key NOT IN (SELECT s3_key FROM upload_ledger_log))
GROUP BY s3_key
