-- Months missing between each type's earliest and latest landed month.
WITH n AS (SELECT rel_path, regexp_extract(rel_path, '[^/]*$') AS name FROM landing_files),
d AS (
    SELECT DISTINCT regexp_extract(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 1) AS data_type,
           CAST(regexp_extract(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 2) AS INTEGER) * 12
             + CAST(regexp_extract(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 3) AS INTEGER) - 1 AS m,
           CAST(regexp_extract(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 3) AS INTEGER) AS month
    FROM n WHERE regexp_full_match(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet')
      AND rel_path = regexp_extract(name, '(?s)(.*)_tripdata_([0-9]{4})-([0-9]{2})\.parquet', 1) || '/' || name
),
b AS (SELECT data_type, min(m) AS lo, max(m) AS hi FROM d WHERE month BETWEEN 1 AND 12 GROUP BY data_type),
s AS (SELECT b.data_type, g.m FROM b, generate_series(b.lo + 1, b.hi - 1) AS g(m) WHERE b.hi - b.lo > 1)
SELECT data_type, CAST(floor(m / 12) AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month FROM s
WHERE (data_type, m) NOT IN (SELECT (data_type, m) FROM d WHERE month BETWEEN 1 AND 12)
