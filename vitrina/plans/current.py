"""A product table that holds each item's newest record.

Batches of dump lines are merged into the stored table.  An item's newest
record replaces its earlier ones as a whole; records without an item id
(NULL or 0) replace nothing and all stay.  Which record is newer follows
from its shard and line alone, so neither the order of batches nor a
repeated merge changes the table.

The table is partitioned by blocks of item ids.  New items usually get
neighbouring ids, so a batch touches few blocks, and only those are read
and rewritten; Spark swaps them in when the whole merge has been written.
Records without an item id lie in blocks of their own, by shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from vitrina.operators.ingest import ingest_records
from vitrina.plans.batches import shard_batches
from vitrina.schemas import PRODUCTS

#: Neighbouring item ids in one block, and blocks of items at most; part of the table's layout.
IDS_PER_BLOCK = 100_000
BLOCKS = 2_048
#: Blocks of records without an item id.
SHARD_BLOCKS = 256

CURRENT = StructType([StructField("shard", StringType()), StructField("line_no", LongType()), *PRODUCTS.fields])
STORED = StructType([*CURRENT.fields, StructField("block", IntegerType())])


def item() -> Column:
    """The item that a record describes; NULL where it names none."""
    return F.nullif(F.col("sku_id"), F.lit(0).cast("long"))


def block() -> Column:
    """The block of a record: from 0 on for items, below 0 for records without one."""
    by_id = F.pmod(F.floor(item() / IDS_PER_BLOCK), F.lit(BLOCKS))
    by_shard = -1 - F.pmod(F.xxhash64("shard"), F.lit(SHARD_BLOCKS))
    return F.coalesce(by_id, by_shard).cast("int")


def newest_records(records: DataFrame) -> DataFrame:
    """One record for each item, the one highest by shard and line, and all records without an item.

    The maximum combines before the shuffle, so an item listed very often
    stays cheap, and records without an item are spread by their line.
    """
    alone = item().isNull()
    keys = [item().alias("_item"), F.when(alone, F.col("shard")).alias("_shard"), F.when(alone, F.col("line_no")).alias("_line")]
    newest = F.max_by(F.struct(*records.columns), F.struct("shard", "line_no")).alias("_record")
    return records.groupBy(*keys).agg(newest).select("_record.*")


def merge_products(records: DataFrame, path: str) -> None:
    """Merge ``records`` (``shard``, ``line_no`` and the product columns) into the table at ``path``."""
    spark = records.sparkSession
    batch = newest_records(records.select(*CURRENT.names)).withColumn("block", block())
    stored = read_stored(spark, path)
    if stored is not None:
        touched = [r.block for r in batch.select("block").distinct().collect()]  # at most one row for each block
        batch = newest_records(stored.where(F.col("block").isin(touched)).unionByName(batch))
    # Rebalancing joins small blocks into one task and divides large ones.
    writer = batch.select(*STORED.names).hint("rebalance", "block").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("block").parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` with its blocks; None where there is none yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.schema(STORED).parquet(path)


def read_current_products(spark: SparkSession, path: str) -> DataFrame:
    """Each item's newest record and the records without an item, with their shard and line."""
    stored = read_stored(spark, path)
    return spark.createDataFrame([], CURRENT) if stored is None else stored.drop("block")


def merge_shards(lines: DataFrame, path: str, shards_per_batch: int | None = None) -> DataFrame:
    """Ingest dump lines in batches of shards, in name order, and merge each; return the final table.

    Rejected lines replace nothing.
    """
    for batch in shard_batches(lines, shards_per_batch):
        merge_products(ingest_records(batch), path)
    return read_current_products(lines.sparkSession, path)
