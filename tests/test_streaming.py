"""Streams stopped and restarted neither lose nor repeat rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import normalized
from vitrina.operators.ingest import ingest_records
from vitrina.operators.recommend import recommend
from vitrina.sources.index_store import read_index
from vitrina.streaming.ingest_stream import start_ingest_stream
from vitrina.streaming.recommend_stream import read_recommendations, start_recommend_stream


def test_ingest_stream_restarts_without_loss_or_repeats(spark, data_root, tmp_out):
    lines = spark.read.parquet(f"{data_root}/odd/product_lines.parquet").select("shard", "line_no", "line")
    piece = F.pmod(F.col("line_no"), F.lit(3))
    source, out, ckpt = f"{tmp_out}/src", f"{tmp_out}/out", f"{tmp_out}/ckpt"
    lines.filter(piece == 0).write.parquet(f"{source}/a")
    start_ingest_stream(spark, f"{source}/*", out, ckpt).awaitTermination()
    first = spark.read.parquet(out).count()
    lines.filter(piece != 0).write.parquet(f"{source}/b")
    start_ingest_stream(spark, f"{source}/*", out, ckpt).awaitTermination()
    # A restart with nothing new adds nothing.
    start_ingest_stream(spark, f"{source}/*", out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    want = ingest_records(lines)
    assert 0 < first < got.count()
    assert normalized(got.select(*want.columns).collect()) == normalized(want.collect())


def test_recommend_stream_drops_resent_copies_and_answers_late_phrases(spark, data_root, tmp_out):
    # Made-up arrivals: a resent copy in a later batch and a phrase typed
    # 48 hours before rows already seen.
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    batch1 = [(1, "Толстовка мужская", t0), (2, "кружка для кухни", t0 + dt.timedelta(hours=1))]
    batch2 = [(1, "Толстовка мужская", t0), (3, "сумка женская", t0 - dt.timedelta(hours=48))]
    schema = "query_id long, query string, asked_at timestamp"
    source, out, ckpt = f"{tmp_out}/src", f"{tmp_out}/out", f"{tmp_out}/ckpt"
    root = f"{data_root}/sf0.01"
    spark.createDataFrame(batch1, schema).write.parquet(f"{source}/1")
    start_recommend_stream(spark, f"{source}/*", root, out, ckpt).awaitTermination()
    spark.createDataFrame(batch2, schema).write.parquet(f"{source}/2")
    start_recommend_stream(spark, f"{source}/*", root, out, ckpt).awaitTermination()
    got = read_recommendations(spark, out)
    assert sorted(r.query_id for r in got.select("query_id").collect()) == [1, 2, 3]
    index = read_index(spark, root)
    want = recommend(spark.createDataFrame(batch1 + batch2, schema), index.categories, index.products, index.clusters)
    assert normalized(got.collect()) == normalized(want.collect())
