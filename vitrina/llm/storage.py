"""Intermediate results kept as Parquet in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrina.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back.

    Cuts lineage as a checkpoint does, but in compressed columns, so that
    a later reader takes only those it needs and Spark knows their size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
