"""Ingest of dump lines as they arrive, restartable without loss or repeats.

New files of ``shard, line_no, line`` rows land in a source folder.  The
stream decodes them with the same rules as the batch ingest and appends
accepted rows to a Parquet product table.  Progress lives in the
checkpoint folder and the file sink commits each micro-batch once, so a
stop and restart at any point neither loses nor repeats a line's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vitrina.operators.ingest import ingest_records
from vitrina.schemas import PRODUCT_LINES


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PRODUCT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_ingest_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops after the files present now."""
    records = ingest_records(line_stream(spark, source, max_files_per_trigger))
    writer = records.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out)
