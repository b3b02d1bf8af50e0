-- Content type each landing file is published with.
SELECT rel_path,
       CASE WHEN lower(regexp_extract(rel_path, '[^/]*$')) LIKE '%.parquet'
                 AND length(regexp_extract(rel_path, '[^/]*$')) > length('.parquet')
            THEN 'application/x-parquet' ELSE 'application/octet-stream' END AS content_type
FROM landing_files
