-- Current fetch-ledger values that are not well-formed SHA-256 digests.
WITH ledger AS (
    SELECT url, checksum, saved_at FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY saved_at DESC, checksum DESC NULLS LAST) AS rn
        FROM fetch_ledger_log) WHERE rn = 1
)
SELECT url, checksum,
       CASE WHEN checksum IS NULL THEN 'null' WHEN checksum = '' THEN 'stale_marker' ELSE 'malformed' END AS problem
FROM ledger WHERE checksum IS NULL OR NOT regexp_full_match(checksum, '[0-9a-f]{64}')
