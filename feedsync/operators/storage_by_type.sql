-- Files, bytes and data files per top-level directory.
WITH f AS (
    SELECT rel_path, octet_length(body) AS len,
           CASE WHEN strpos(rel_path, '/') > 0 THEN split_part(rel_path, '/', 1) ELSE '' END AS dir,
           regexp_extract(rel_path, '[^/]*$') AS name
    FROM landing_files
)
SELECT dir, CAST(count(*) AS BIGINT) AS files, CAST(sum(len) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE regexp_full_match(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet')
                          AND rel_path = regexp_extract(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 1) || '/' || name) AS BIGINT) AS data_files
FROM f GROUP BY dir
