"""Clusterings with different numbers of clusters, compared."""

import numpy as np
import pytest

from vitrina import jobs
from vitrina.config import IndexConfig
from vitrina.operators import clustering as cl
from vitrina.operators.cluster_count import compare_cluster_counts


def keyworded(spark, texts):
    rows = [(i, "c", f"t{i}", text, text.split()) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "sku_id long, category string, raw_title string, text_keywords string, keywords array<string>")


def test_equals_separate_fits(spark, odd):
    products = jobs._keyworded(spark, odd)
    compared, best = compare_cluster_counts(products, (8, 3))
    rows = compared.collect()
    assert [r.k for r in rows] == [3, 8] and sum(r.best for r in rows) == 1
    assert max(rows, key=lambda r: r.silhouette).best
    for row in rows:
        model, featurized = cl.fit_clusters(products, IndexConfig(k=row.k))
        clustered = cl.assign_clusters(model, featurized)
        labelled = [(r.cluster_id, r.features.toArray()) for r in clustered.select("cluster_id", "features").collect()]
        centres = model.kmeans.clusterCenters()
        assert row.cost == pytest.approx(sum(np.square(v - centres[c]).sum() for c, v in labelled))
        assert row.clusters == len({c for c, _ in labelled})
        assert row.silhouette == pytest.approx(cl.cluster_silhouette(clustered).first().silhouette)
        if row.best:
            assert len(best.kmeans.clusterCenters()) == len(centres)


def test_few_distinct_products(spark):
    config = IndexConfig(min_doc_freq=1)
    one = compare_cluster_counts(keyworded(spark, ["a b"] * 9), (2, 5), config)[0].collect()
    assert [tuple(r) for r in one] == [(2, 1, 0.0, None, True), (5, 1, 0.0, None, False)]
    two = compare_cluster_counts(keyworded(spark, ["a", "b"] * 9), (5, 2), config)[0].collect()
    assert [(r.k, r.clusters, r.best) for r in two] == [(2, 2, True), (5, 2, False)]


def test_nothing_stays_cached(spark, odd, tmp_out):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    compare_cluster_counts(jobs._keyworded(spark, odd), (2,))
    jobs.build_catalog_index(spark, odd, out=tmp_out)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
