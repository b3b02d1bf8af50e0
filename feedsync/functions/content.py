"""Content facts of a file: digest, size and the content type it is published with."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsync.functions.naming import basename_col

PARQUET_TYPE = "application/x-parquet"
DEFAULT_TYPE = "application/octet-stream"

# Digest of no bytes, the checksum of an empty file.
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def sha256_hex(body: Column) -> Column:
    """Lowercase hex SHA-256 of a binary column, computed in the JVM."""
    return F.sha2(body, 256)


def content_type_col(path: Column) -> Column:
    """'application/x-parquet' when the basename's last suffix is '.parquet' in any case.

    The suffix is the text from the last '.'; a name whose only '.' is its first
    character has none, so '.parquet' alone is not a Parquet file.
    """
    name = F.lower(basename_col(path))
    has_suffix = F.length(name) > F.lit(len(".parquet"))
    return F.when(name.endswith(".parquet") & has_suffix, F.lit(PARQUET_TYPE)).otherwise(F.lit(DEFAULT_TYPE))


def is_sha256_hex(checksum: Column) -> Column:
    return (F.length(checksum) == 64) & checksum.rlike(r"^[0-9a-f]+\z")
