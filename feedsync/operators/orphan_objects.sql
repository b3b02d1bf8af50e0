-- Objects under 'data/' that no upload-ledger row names.
SELECT bucket, s3_key, arg_max(size, last_modified) AS size, max(last_modified) AS last_modified
FROM bucket_objects
WHERE starts_with(s3_key, 'data/') AND s3_key NOT IN (SELECT s3_key FROM upload_ledger_log)
GROUP BY bucket, s3_key
