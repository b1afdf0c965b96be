"""Ingest of a dump in successive batches of shards, appended to one table.

Shards are taken in name order.  The first batch replaces the product
table and later batches add files to it, never rewriting earlier rows.
The table is tab-separated text with a header in every file, so each file
can be read on its own.  Ingest never yields a NULL text column (missing
text is ''), so reading the text columns back as '' where the file has an
empty field restores the rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitrina.operators.ingest import ingest_records
from vitrina.plans.batches import shard_batches
from vitrina.schemas import PRODUCTS
from vitrina.sources.tsv import read_tsv, write_tsv

TEXT_COLUMNS = ("category", "raw_title", "description", "brand", "colors")
APPENDED = StructType([StructField("shard", StringType()), StructField("line_no", LongType()), *PRODUCTS.fields])


def ingest_append(lines: DataFrame, path: str, shards_per_batch: int | None = None) -> DataFrame:
    """Ingest ``lines`` batch by batch into ``path`` and return the final table."""
    for number, batch in enumerate(shard_batches(lines, shards_per_batch)):
        write_tsv(ingest_records(batch), path, append=number > 0)
    return read_appended(lines.sparkSession, path)


def read_appended(spark, path: str) -> DataFrame:
    """The appended product table with its declared schema."""
    table = read_tsv(spark, path, APPENDED)
    return table.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in table.columns]
    )
