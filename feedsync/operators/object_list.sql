-- Objects of trip-archive whose key starts with 'data/'.
SELECT s3_key, arg_max(size, last_modified) AS size, max(last_modified) AS last_modified
FROM bucket_objects WHERE bucket = 'trip-archive' AND starts_with(s3_key, 'data/')
GROUP BY s3_key
