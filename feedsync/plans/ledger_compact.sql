-- One current row per url of the fetch-ledger log.
WITH ledger AS (
    SELECT url, checksum, saved_at FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY saved_at DESC, checksum DESC NULLS LAST) AS rn
        FROM fetch_ledger_log) WHERE rn = 1
)
SELECT url, checksum, saved_at FROM ledger
