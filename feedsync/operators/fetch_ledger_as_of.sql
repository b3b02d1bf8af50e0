-- The fetch ledger as it stood on 2026-01-01T00:00:00Z.
SELECT url, checksum, saved_at FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY saved_at DESC, checksum DESC NULLS LAST) AS rn
    FROM fetch_ledger_log WHERE saved_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00') WHERE rn = 1
