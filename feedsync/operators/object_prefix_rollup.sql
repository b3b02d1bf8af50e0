-- Objects and bytes per bucket and key prefix up to the second '/'.
SELECT bucket,
       CASE WHEN regexp_matches(s3_key, '^[^/]*/[^/]*/') THEN regexp_extract(s3_key, '^([^/]*/[^/]*)/', 1) ELSE s3_key END AS prefix,
       CAST(count(*) AS BIGINT) AS objects, CAST(sum(size) AS BIGINT) AS bytes
FROM bucket_objects GROUP BY ALL
