-- Writes, distinct real checksums and time span per url.
SELECT url, CAST(count(*) AS BIGINT) AS writes,
       CAST(count(DISTINCT checksum) FILTER (WHERE checksum <> '') AS BIGINT) AS revisions,
       min(saved_at) AS first_saved_at, max(saved_at) AS last_saved_at
FROM fetch_ledger_log GROUP BY url
