"""Raw dump lines with their file and position.

A dump is a set of shard files of JSON lines, usually zstd-compressed
(Spark decodes ``.zst`` text natively).  Each line keeps its shard (the
file's path, as folders may hold files of one name) and 1-based position,
so file order is (shard, line_no) and every line has a stable key for
limits, quarantine and streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.session import materialize, row_count_at_most

#: File splits whose line offsets are sent to every task; a longer list is joined by shuffling.
BROADCAST_SPLITS = 200_000


def read_raw_shards(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """``shard, line_no, line`` for every line of the given files and of all files under the given folders.

    Lines end at LF, CR LF or CR, or at ``line_sep`` alone where given.
    Line numbers are exact for splittable and unsplittable files alike.
    ``monotonically_increasing_id`` is contiguous within one file split,
    so a line's position is its offset from the split's first id plus the
    line count of the file's earlier splits.  Those counts are taken first,
    one row per split; the files are read once to count and once to emit.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("recursiveFileLookup", "true")
    raw = (reader.option("lineSep", line_sep) if line_sep else reader).text(paths)
    scan = raw.select(
        F.col("_metadata.file_path").alias("shard"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = scan.groupBy("shard", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    if row_count_at_most(offsets, BROADCAST_SPLITS):
        offsets = F.broadcast(offsets)
    line_no = F.col("_before") + (F.col("_id") - F.col("_first")) + 1
    return scan.join(offsets, ["shard", "_block"]).select("shard", line_no.cast("long").alias("line_no"), "line")


def lines_from_table(table: DataFrame) -> DataFrame:
    """``shard, line_no, line`` from a table of already-numbered dump lines."""
    return table.select("shard", F.col("line_no").cast("long"), "line")
