"""Places of rows in an order, found without gathering any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsync.llm.text import settle


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each value of ``group`` in ascending order of ``order`` (nulls first), and
    ``size``, the number of rows with that value.

    The table is dealt out by ranges of group and order, so a group of any size is spread over tasks.  A row's place is its
    place in its range plus the sizes of its group's earlier ranges.  ``rows`` is read twice and should be stored;
    ``group`` must not be null.
    """
    keys = [group, *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The number holds the task in its upper bits and the place in the task in the 33 lower ones.
    stored = settle(ranged.withColumn("place", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("place", 33)
    ranges = stored.groupBy(group, part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")
    starts = ranges.select(group, "part", shift.alias("shift"), F.sum("n").over(whole).alias("size"))
    placed = stored.withColumn("part", part).join(starts, [group, "part"])
    return placed.select(*rows.columns, (F.col("place") + F.col("shift")).alias("place"), "size")
