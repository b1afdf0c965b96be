"""Gapless row numbers within a group, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered by one task's sort, on average.
ROWS_PER_BLOCK = 20_000


def number_within(df: DataFrame, group: str, order: str, name: str, blocks: int) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2 ... within each ``group``.

    Every group is split into ``blocks`` by a hash of ``order``; rows are
    numbered inside their block, and a block starts where the one before
    it ended.  A group with most of the rows is thus shared by many tasks.
    The numbers depend on the data only, as long as ``order`` is unique
    within the group; rows that tie get different numbers all the same.
    """
    split = df.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        split.groupBy(group, "_block")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_block").orderBy(order)
    return (
        split.join(starts, [group, "_block"])
        .withColumn(name, (F.row_number().over(inside) - 1 + F.col("_start")).cast("long"))
        .drop("_block", "_start")
    )


def blocks_for(rows: int, groups: int = 1) -> int:
    """Blocks per group so that blocks of evenly filled groups hold ``ROWS_PER_BLOCK`` rows."""
    return max(1, -(-rows // (ROWS_PER_BLOCK * groups)))
