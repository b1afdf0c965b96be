"""Ingest of a folder tree of compressed shard files into one product table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.ingest import ingest_records
from vitrina.schemas import PRODUCT_COLUMNS
from vitrina.sources.raw_lines import read_raw_shards


def _url(spark: SparkSession, root: str) -> str:
    """``root`` as Spark spells it in front of the files below it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    url = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return f"{url.getScheme()}:{'//' + url.getAuthority() if url.getAuthority() else ''}{url.getRawPath()}".rstrip("/")


def _decoded(url: Column) -> Column:
    """A part of a URL path as plain text; a plus sign stands for itself there."""
    return F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))


def ingest_shard_files(spark: SparkSession, root: str, path: str) -> tuple[DataFrame, dict]:
    """Products of all shard files under ``root``, written to ``path``, and the run's counts.

    Each row names the ``folder`` (relative to ``root``, '' for files right
    in it), the ``file`` and the ``position`` of its line, so files of one
    name in different folders stay apart and every row can be traced to its
    line.  Blank and rejected lines count as positions but give no row.  The
    counts, ``lines`` read and ``accepted``, are observed during the write.
    """
    observation = Observation("shard-files")
    records = ingest_records(read_raw_shards(spark, root), observation)
    below = F.substring("shard", len(_url(spark, root)) + 2, 1 << 30)
    records.select(
        _decoded(F.regexp_extract(below, "^(?:(.*)/)?[^/]*$", 1)).alias("folder"),
        _decoded(F.substring_index(below, "/", -1)).alias("file"),
        F.col("line_no").alias("position"),
        *PRODUCT_COLUMNS,
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), observation.get
