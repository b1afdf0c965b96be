"""Laws of the TF-IDF features and the k-means clustering."""

import math
import struct

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from vitrina import jobs
from vitrina.config import IndexConfig
from vitrina.operators import clustering as cl
from vitrina.operators import keywords as kw


def murmur3_32(data: bytes, seed: int) -> int:
    """Reference MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(word: str, n: int = 500) -> int:
    return murmur3_32(word.encode("utf-8"), 42) % n


def test_known_buckets():
    assert [bucket(w) for w in ["a", "ring", "widget", "платье", "сумка"]] == [467, 446, 269, 27, 301]


@pytest.fixture(scope="module")
def tf_rows(spark, data_root):
    tf = cl.hashed_term_frequencies(jobs._keyworded(spark, f"{data_root}/sf0.01"))
    return tf.select("raw_title", "category", "text_keywords", cl.vector_as_map("tf").alias("tf")).collect()


def test_term_frequencies_follow_the_hash(tf_rows):
    assert tf_rows
    for r in tf_rows:
        words = r.text_keywords.lower().split(" ")
        want = {}
        for w in words:
            want[bucket(w)] = want.get(bucket(w), 0.0) + 1.0
        assert dict(r.tf) == want


def test_tfidf_follows_its_formula(spark, data_root, tf_rows):
    n = len(tf_rows)
    df = {}
    for r in tf_rows:
        for b in r.tf:
            df[b] = df.get(b, 0) + 1
    weights = {
        (r.raw_title, r.category): dict(r.features)
        for r in jobs.tfidf_weights(spark, f"{data_root}/sf0.01").collect()
    }
    for r in tf_rows:
        got = weights[(r.raw_title, r.category)]
        assert set(got) == set(r.tf)
        for b, count in r.tf.items():
            idf = math.log((n + 1) / (df[b] + 1)) if df[b] >= 5 else 0.0
            assert got[b] == pytest.approx(count * idf, rel=1e-9, abs=1e-12)


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    root = f"{data_root}/sf0.01"
    keyworded = jobs._keyworded(spark, root)
    model, featurized = cl.fit_clusters(keyworded)
    clustered = cl.assign_clusters(model, featurized)
    rows = clustered.select(*cl.KEY, "cluster_id", vector_to_array("features").alias("x")).collect()
    return keyworded, model, rows


def test_every_product_gets_its_nearest_centre(fitted):
    _, model, rows = fitted
    centres = np.array(model.kmeans.clusterCenters())
    assert len(centres) == IndexConfig().k
    for r in rows:
        d = ((centres - np.array(r.x)) ** 2).sum(axis=1)
        assert d[r.cluster_id] <= d.min() + 1e-9
        assert 0 <= r.cluster_id < len(centres)


def test_fit_does_not_depend_on_partitioning(spark, fitted):
    keyworded, _, rows = fitted
    base = {(r.raw_title, r.category): r.cluster_id for r in rows}
    other_model, other_feat = cl.fit_clusters(keyworded.repartition(3).sortWithinPartitions(F.rand(7)))
    other = cl.assign_clusters(other_model, other_feat).select(*cl.KEY, "cluster_id").collect()
    assert {(r.raw_title, r.category): r.cluster_id for r in other} == base


def test_reloaded_model_labels_identically(spark, data_root, tmp_out):
    rows = jobs.reload_cluster_model(spark, f"{data_root}/sf0.01", model_path=f"{tmp_out}/model").collect()
    assert rows and all(r.cluster_id == r.reloaded_cluster_id for r in rows)


def test_silhouette_matches_exact_computation(spark, data_root, fitted):
    _, _, rows = fitted
    x = np.array([r.x for r in rows])
    labels = np.array([r.cluster_id for r in rows])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    scores = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        scores.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    got = jobs.cluster_silhouette(spark, f"{data_root}/sf0.01").first()
    assert got.products == len(x) and got.clusters == len(set(labels))
    assert got.silhouette == pytest.approx(float(np.mean(scores)), abs=1e-6)


def test_k_is_clamped_to_distinct_vectors(spark):
    rows = [("t%d" % i, "c", kws) for i, kws in enumerate([["a", "b"]] * 4 + [["a"]] + [["c"]] * 5)]
    df = spark.createDataFrame(rows, "raw_title string, category string, keywords array<string>")
    df = df.withColumn("sku_id", F.lit(1).cast("long")).withColumn("text_keywords", F.concat_ws(" ", "keywords"))
    model, featurized = cl.fit_clusters(df)
    labels = cl.assign_clusters(model, featurized).select("cluster_id").collect()
    assert len(labels) == 10 and {r.cluster_id for r in labels} <= {0, 1, 2}


def test_single_vector_gives_cluster_zero(spark):
    df = spark.createDataFrame([("t1", "c", "x"), ("t2", "c", "x")], "raw_title string, category string, text_keywords string")
    df = df.withColumn("sku_id", F.lit(1).cast("long"))
    model, featurized = cl.fit_clusters(df)
    assert model.kmeans is None
    assert {r.cluster_id for r in cl.assign_clusters(model, featurized).collect()} == {0}


def test_cluster_keywords_follow_assignment(spark, data_root, fitted):
    keyworded, model, _ = fitted
    clustered = cl.assign_clusters(model, cl.fit_clusters(keyworded)[1])
    counts = {}
    for r in clustered.select("cluster_id", "keywords").collect():
        for w in r.keywords:
            if len(w) >= 3:
                counts.setdefault(r.cluster_id, {}).setdefault(w, 0)
                counts[r.cluster_id][w] += 1
    want = {c: [w for w, _ in sorted(ws.items(), key=lambda t: (-t[1], t[0]))[:10]] for c, ws in counts.items()}
    got = {r.cluster_id: list(r.cluster_keywords) for r in kw.cluster_keywords(clustered).collect()}
    assert got == want
