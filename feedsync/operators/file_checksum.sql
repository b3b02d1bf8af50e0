-- SHA-256 of every landing file.
SELECT rel_path, sha256(body) AS checksum, CAST(octet_length(body) AS BIGINT) AS length FROM landing_files
