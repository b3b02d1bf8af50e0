-- Every landing file with its basename and size.
SELECT rel_path, regexp_extract(rel_path, '[^/]*$') AS filename, CAST(octet_length(body) AS BIGINT) AS length
FROM landing_files
