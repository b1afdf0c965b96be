"""Reading the named input tables of a data folder.

A data folder holds one Parquet dataset per table, named
``<table>.parquet``: the raw dump lines, the flattened catalog, the
search phrases, the stop words and the three published index tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "product_lines",
    "catalog",
    "search_phrases",
    "stop_words",
    "category_words",
    "cluster_words",
    "sku_clusters",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet" if "://" in root else os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    return spark.read.parquet(table_path(root, name))
