-- The upload ledger under /srv/landing as it stood on 2026-01-01T00:00:00Z.
SELECT rel_path, s3_key, checksum, recorded_at FROM (
    SELECT substr(local_path, length('/srv/landing/') + 1) AS rel_path, s3_key, checksum, recorded_at,
           row_number() OVER (PARTITION BY substr(local_path, length('/srv/landing/') + 1)
                              ORDER BY recorded_at DESC, checksum DESC NULLS LAST, s3_key DESC NULLS LAST) AS rn
    FROM upload_ledger_log
    WHERE recorded_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND starts_with(local_path, '/srv/landing/')
) WHERE rn = 1
