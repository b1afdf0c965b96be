"""Spread documents over a fixed number of shards of near equal size.

Copies of one text form a group that is never divided.  Groups are packed
best-fit-decreasing: from the largest down, each goes where it leaves the
least room.  The capacity is the smallest with which that packing needs no
more than the wanted shards, so the shards come out near equal.

Only group sizes decide, and only a bounded number of them reaches the
driver: groups above ``1 / (shards * UNITS_PER_SHARD)`` of all bytes come
singly (there can be no more than ``shards * UNITS_PER_SHARD`` of those),
smaller ones in as many bundles by hash of their text.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.numbering import blocks_for, number_within
from vitrina.session import materialize

#: Bytes counted for each document besides its text.
OVERHEAD_BYTES = 16
UNITS_PER_SHARD = 256


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int] | None:
    """The bin of each size, opening a bin when none has room; None if a size exceeds ``capacity``.

    Open bins stand in an ordered index of (room left, bin), so the
    tightest bin that still fits is found by binary search.
    """
    bins = [0] * len(sizes)
    room: list[tuple[int, int]] = []
    opened = 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        if size > capacity:
            return None
        at = bisect_left(room, (size, -1))
        if at == len(room):
            left, chosen = capacity, opened
            opened += 1
        else:
            left, chosen = room.pop(at)
        bins[i] = chosen
        insort(room, (left - size, chosen))
    return bins


def balanced_bins(sizes: list[int], shards: int) -> list[int]:
    """A shard for each size: the tightest capacity at which best-fit-decreasing needs ``shards``.

    A size above the mean of what is left gets a shard of its own, so one
    huge group doesn't raise the capacity of all others.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    result, total, alone = [0] * len(sizes), sum(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) >= total:
        result[order[alone]] = alone
        total -= sizes[order[alone]]
        alone += 1
    rest, free = order[alone:], shards - alone
    if not rest:
        return result
    small = [sizes[i] for i in rest]
    low, high = max(small[0], -(-total // free)), small[0] + -(-total // free)
    packed = best_fit_decreasing(small, high)
    while low < high:
        middle = (low + high) // 2
        bins = best_fit_decreasing(small, middle)
        if max(bins) < free:
            packed, high = bins, middle
        else:
            low = middle + 1
    for i, chosen in zip(rest, packed):
        result[i] = alone + chosen
    return result


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """One row per row of ``documents`` (columns ``doc_id``, ``text``): its shard and its place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    ``OVERHEAD_BYTES``; a null text has none), ``text_crc32``, ``shard``
    (0 to ``shards`` - 1) and ``slot`` (0, 1, 2 ... within the shard).
    Null and empty texts count as one text; an empty table gives no rows;
    other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    units = shards * UNITS_PER_SHARD
    rows = materialize(
        documents.select(
            "doc_id",
            (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("_group"),
        )
    )
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = rows.groupBy("_group").agg(F.sum("size").alias("_bytes"))
    large = F.col("_bytes") * units >= total
    singles = groups.where(large).select("_group", "_bytes").collect()
    bundle = F.pmod(F.xxhash64("_group"), F.lit(units))
    bundles = groups.where(~large).groupBy(bundle.alias("_unit")).agg(F.sum("_bytes").alias("_bytes")).collect()
    singles.sort(key=lambda r: bytes(r["_group"]))
    bundles.sort(key=lambda r: r["_unit"])
    bins = balanced_bins([r["_bytes"] for r in (*singles, *bundles)], shards)

    spark = documents.sparkSession
    single_shards = spark.createDataFrame(
        [(bytes(r["_group"]), b) for r, b in zip(singles, bins)], "_group binary, _single int"
    )
    bundle_shards = spark.createDataFrame(
        [(r["_unit"], b) for r, b in zip(bundles, bins[len(singles) :])], "_unit long, _bundled int"
    )
    placed = (
        rows.withColumn("_unit", bundle)
        .join(F.broadcast(single_shards), "_group", "left")
        .join(F.broadcast(bundle_shards), "_unit", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("_single", "_bundled").alias("shard"))
    )
    return number_within(placed, "shard", "doc_id", "slot", blocks_for(count, shards))
