"""Successive batches of a dump's shards."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Batches that a dump is taken in if the caller names no size; smaller dumps come shard by shard.
BATCHES = 16


def shard_batches(lines: DataFrame, shards_per_batch: int | None = None) -> Iterator[DataFrame]:
    """The lines of successive shards, in name order.

    Every batch reads the table and has a cost of its own, so without
    ``shards_per_batch`` their number stays the same however many shards there are.
    """
    if shards_per_batch is not None and shards_per_batch <= 0:
        raise ValueError("shards_per_batch must be positive")
    shards = [r.shard for r in lines.select("shard").distinct().orderBy("shard").collect()]
    size = shards_per_batch or max(1, -(-len(shards) // BATCHES))
    for start in range(0, len(shards), size):
        batch = shards[start : start + size]
        # A range lets Parquet skip the row groups of other shards.  A null name sorts first and matches nothing.
        yield lines.where(F.col("shard").between(batch[0] or "", batch[-1]))
