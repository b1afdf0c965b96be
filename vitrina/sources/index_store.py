"""The published index: three Parquet tables under one root.

``category_words`` (required), ``cluster_words`` and ``sku_clusters``.
Writing replaces an earlier index, or leaves an existing one untouched
when asked to keep it.  Reading tolerates a missing product table (no
clusters) and a missing cluster table (no cluster keywords), but not a
missing category table.

``index_status`` says whether a full index is complete.  It is reset before
the first table is written and set after the last, so an index that was
only partly written is never taken for one to keep.  An index without that
table, as another program may have written it, is complete if its three
tables are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.schemas import CATEGORY_KEYWORDS, CLUSTER_KEYWORDS, CLUSTERED_PRODUCTS
from vitrina.tables import table_path

CATEGORY_TABLE = "category_words"
CLUSTER_TABLE = "cluster_words"
PRODUCT_TABLE = "sku_clusters"
STATUS_TABLE = "index_status"
INDEX_TABLES = (CATEGORY_TABLE, CLUSTER_TABLE, PRODUCT_TABLE)
SCHEMAS = {CATEGORY_TABLE: CATEGORY_KEYWORDS, CLUSTER_TABLE: CLUSTER_KEYWORDS, PRODUCT_TABLE: CLUSTERED_PRODUCTS}


class MissingIndexError(FileNotFoundError):
    """The required category table of an index is missing."""


@dataclass(frozen=True)
class Index:
    """The three index tables as DataFrames."""

    categories: DataFrame
    clusters: DataFrame
    products: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {CATEGORY_TABLE: self.categories, CLUSTER_TABLE: self.clusters, PRODUCT_TABLE: self.products}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def category_table_exists(spark: SparkSession, root: str) -> bool:
    """Whether the root holds a completely written category table."""
    return _exists(spark, f"{table_path(root, CATEGORY_TABLE)}/_SUCCESS")


def index_complete(spark: SparkSession, root: str) -> bool:
    """Whether the root holds all three tables of one finished build."""
    path = table_path(root, STATUS_TABLE)
    if _exists(spark, path):
        return _exists(spark, f"{path}/_SUCCESS") and spark.read.parquet(path).first()["complete"]
    return all(_exists(spark, f"{table_path(root, name)}/_SUCCESS") for name in INDEX_TABLES)


def set_complete(spark: SparkSession, root: str, complete: bool) -> None:
    status = spark.createDataFrame([(complete,)], "complete boolean").coalesce(1)
    status.write.mode("overwrite").parquet(table_path(root, STATUS_TABLE))


def write_index(index: Index, root: str, overwrite: bool = True) -> bool:
    """Write the three tables under ``root``.

    With ``overwrite=False`` an existing index is kept as it is and
    nothing is written.  Returns whether the tables were written.
    """
    spark = index.categories.sparkSession
    if not overwrite and index_complete(spark, root):
        return False
    set_complete(spark, root, False)
    for name, df in index.tables().items():
        df.write.mode("overwrite").parquet(table_path(root, name))
    set_complete(spark, root, True)
    return True


def _read_or_empty(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, bool]:
    path = table_path(root, name)
    if _exists(spark, path):
        return spark.read.parquet(path), True
    return spark.createDataFrame([], SCHEMAS[name]), False


def read_index(spark: SparkSession, root: str) -> Index:
    """Open the index; a missing category table raises :class:`MissingIndexError`."""
    categories, present = _read_or_empty(spark, root, CATEGORY_TABLE)
    if not present:
        raise MissingIndexError(f"no category table under {root}")
    clusters, _ = _read_or_empty(spark, root, CLUSTER_TABLE)
    products, _ = _read_or_empty(spark, root, PRODUCT_TABLE)
    return Index(categories, clusters, products)


def load_status(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, present, rows`` for the three tables of an index.

    Fails like :func:`read_index` when the category table is missing.
    """
    read_index(spark, root)
    parts = []
    for name in INDEX_TABLES:
        df, present = _read_or_empty(spark, root, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(present).alias("present"), F.col("rows").cast("long")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_back_counts(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, rows`` of each table as read back from ``root``."""
    status = load_status(spark, root)
    return status.select("table_name", "rows")
