-- Successful answers for Parquet files whose body was cut short or isn't a Parquet file.
WITH answers AS (
    SELECT url, content_length AS expected, coalesce(octet_length(body), 0) AS received, hex(coalesce(body, ''::BLOB)) AS digits
    FROM origin_files
    WHERE http_status = 200 AND url LIKE '%.parquet'
), judged AS (
    SELECT url, expected, received, CASE
        WHEN expected <> received THEN 'network_error'
        WHEN received < 12 OR left(digits, 8) <> '50415231' OR right(digits, 8) <> '50415231' THEN 'corrupt_file'
    END AS error_type
    FROM answers
)
SELECT url, error_type, expected, received FROM judged WHERE error_type IS NOT NULL
