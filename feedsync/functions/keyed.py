"""Facts (digests, lengths) of the table rows whose key is in a set of keys.

File bodies must never travel through a shuffle, nor be read for more than the keys asked for.  A filter of the
wanted keys meets the rows where they are scanned.  Only rows that pass have their facts computed, and only the facts
(64-character digests, lengths) meet the keys in an exact join.  The plan is the same for any number of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 4096 parts of 4 KB, of which only those with a key in them are sent to the tasks (16 MB at most).
FILTER_BITS = 1 << 27


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1


def rows_near_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose key is in ``keys``, and few others: about one in a hundred at a million keys.

    Rows stay where they are scanned; nothing but the filter moves.
    """
    bit = _bit(F.col(key))
    parts = keys.select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits")
    )
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    met = table.withColumn("_part", F.bitmap_bucket_number(bit)).join(F.broadcast(parts), "_part")
    return met.filter(is_set).select(*table.columns)


def facts_for_keys(table: DataFrame, keys: DataFrame, key: str, facts: list[Column]) -> DataFrame:
    """``key`` and ``facts`` (expressions over ``table``) for rows whose key is in ``keys``."""
    wanted = keys.select(key).distinct()
    # An inner join stays above the facts; a semi join would be moved below them, and the bodies with it.
    return rows_near_keys(table, wanted, key).select(key, *facts).join(wanted, key)
