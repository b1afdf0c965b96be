"""Comparison of clusterings with different numbers of clusters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.config import IndexConfig
from vitrina.operators import clustering as cl

COUNTS = (10, 20, 30, 40, 50)
COMPARED = "k int, clusters bigint, cost double, silhouette double, best boolean"


def clustering_cost(model: cl.ClusterModel, clustered: DataFrame) -> tuple[int, float]:
    """Clusters in use, and the squared distances of all products to their centres, summed.

    Follows from each cluster's size, sum and squared lengths, so one row
    for each cluster is all that leaves the executors.  Without k-means the
    centre is the mean.
    """
    summary = Summarizer.metrics("count", "sum", "normL2").summary(F.col("features")).alias("s")
    cost, sums = 0.0, clustered.groupBy("cluster_id").agg(summary).select("cluster_id", "s.*").collect()
    for row in sums:
        total = row["sum"].toArray()
        centre = total / row["count"] if model.kmeans is None else model.kmeans.clusterCenters()[row.cluster_id]
        squares = float(np.square(row["normL2"].toArray()).sum())
        cost += max(0.0, squares - 2 * float(centre @ total) + row["count"] * float(centre @ centre))
    return len(sums), cost


def compare_cluster_counts(
    keyworded: DataFrame, counts: Sequence[int] = COUNTS, config: IndexConfig = IndexConfig()
) -> tuple[DataFrame, cl.ClusterModel]:
    """Cluster all products once for each number in ``counts``; return the comparison and the best model.

    One row for each ``k``: ``clusters`` in use, ``cost`` (squared distances
    to the centres), ``silhouette`` (NULL below two clusters) and whether it
    is the ``best``, the one with the highest silhouette; ties, and
    clusterings without one, go to the smallest ``k``.  All fits read one
    table of features.
    """
    if not counts or min(counts) < 1:
        raise ValueError("numbers of clusters to try must be positive")
    features, featurized = cl.fit_features(keyworded, config)
    vectors = featurized.select("features").persist()
    try:
        distinct = cl.distinct_vectors(vectors, max(counts))
        rows, models = [], {}
        for k in sorted(set(counts)):
            model = cl.ClusterModel(features, cl.fit_kmeans(vectors, min(k, distinct), replace(config, k=k)))
            clustered = cl.assign_clusters(model, vectors)
            clusters, cost = clustering_cost(model, clustered)
            silhouette = cl.cluster_silhouette(clustered).first().silhouette if clusters > 1 else None
            rows.append((k, clusters, cost, silhouette))
            models[k] = model
    finally:
        vectors.unpersist()
    best = max(rows, key=lambda row: (-1.0 if row[3] is None else row[3], -row[0]))[0]
    compared = [(*row, row[0] == best) for row in rows]
    return keyworded.sparkSession.createDataFrame(compared, COMPARED), models[best]
