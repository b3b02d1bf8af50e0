-- The fetch ledger after a full reset on 2026-01-01T00:00:00Z and the writes that followed.
SELECT url, checksum FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY saved_at DESC, checksum DESC NULLS LAST) AS rn
    FROM fetch_ledger_log WHERE saved_at > TIMESTAMPTZ '2026-01-01 00:00:00+00') WHERE rn = 1
