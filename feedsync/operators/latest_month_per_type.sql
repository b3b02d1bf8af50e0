-- Latest month each data type has published at the origin.
WITH n AS (
    SELECT url, last_modified, substr(url, length('https://cdn.tripfeeds.example/trip-data/') + 1) AS name
    FROM origin_files WHERE http_status = 200 AND starts_with(url, 'https://cdn.tripfeeds.example/trip-data/')
),
p AS (
    SELECT url, last_modified, regexp_extract(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 1) AS data_type,
           CAST(regexp_extract(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 2) AS INTEGER) AS year,
           CAST(regexp_extract(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 3) AS INTEGER) AS month
    FROM n WHERE regexp_full_match(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet') AND strpos(name, '/') = 0
)
SELECT data_type, year, month, last_modified FROM (
    SELECT *, row_number() OVER (PARTITION BY data_type ORDER BY year DESC, month DESC, last_modified DESC) AS rn
    FROM p WHERE month BETWEEN 1 AND 12) WHERE rn = 1
