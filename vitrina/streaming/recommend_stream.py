"""Recommendation for search phrases as they arrive.

Phrases are read as a stream of Parquet files with ``query_id, query,
asked_at``.  Every phrase is answered once, however late it arrives: the
stream remembers all the ids it has answered, in a state store on disk, and
drops resent copies.  The tables derived from the products (title
token 4-grams, dominant clusters) are checkpointed once when the stream
starts.  Each micro-batch is recommended against the fixed published
index and written to its own batch folder in overwrite mode: a batch
re-run after a failure replaces its own output, so a stop and restart
neither loses nor repeats a phrase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from vitrina.config import RecommendConfig
from vitrina.operators.recommend import ProductLookups, product_lookups, recommend
from vitrina.session import materialize
from vitrina.sources.index_store import read_index

PHRASES = StructType(
    [
        StructField("query_id", LongType()),
        StructField("query", StringType()),
        StructField("asked_at", TimestampType()),
    ]
)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def unique_phrases(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PHRASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source).dropDuplicates(["query_id"])


def start_recommend_stream(
    spark: SparkSession,
    source: str,
    index_root: str,
    out: str,
    checkpoint: str,
    config: RecommendConfig = RecommendConfig(),
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops after the files present now."""
    index = read_index(spark, index_root)
    categories = index.categories.cache()
    clusters = index.clusters.cache()
    derived = product_lookups(index.products)
    lookups = ProductLookups(materialize(derived.grams), materialize(derived.dominant))
    target = out.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        recs = recommend(batch, categories, index.products, clusters, config, lookups)
        recs.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    phrases = unique_phrases(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = phrases.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    earlier = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()  # keeps the settings it starts with
    finally:
        spark.conf.set(STATE_STORE, earlier)


def read_recommendations(spark: SparkSession, out: str) -> DataFrame:
    """The appended recommendations without the batch folder column."""
    return spark.read.parquet(out).drop("batch")
