"""Reports over the published index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.sources.index_store import Index


def top_categories(categories: DataFrame, n: int = 5) -> DataFrame:
    """``rank, category, product_count, top_keywords`` of the n largest categories.

    Ordered by product count descending, then category ascending.  The
    ordered limit runs as a per-partition top-n followed by a merge, so
    only n rows per task move; ranks are assigned on those n rows.
    """
    top = categories.orderBy(F.desc("product_count"), F.asc("category")).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("product_count"), F.asc("category"))).cast("int")
    )
    return ranked.select("rank", "category", "product_count", "top_keywords")


def index_summary(index: Index) -> DataFrame:
    """One row: ``products, categories, clusters, keyword_clusters, empty_clusters``.

    ``clusters`` counts the distinct cluster ids in use; ``empty_clusters``
    those ids without a cluster keyword row.  Each total is a scalar
    subquery, so the row is assembled without a join.
    """
    spark = index.categories.sparkSession
    used = index.products.select("cluster_id").distinct()
    empty = used.join(index.clusters.select("cluster_id"), "cluster_id", "left_anti")
    count = F.count(F.lit(1))
    return spark.range(1).select(
        index.products.select(count).scalar().alias("products"),
        index.categories.select(count).scalar().alias("categories"),
        used.select(count).scalar().alias("clusters"),
        index.clusters.select(count).scalar().alias("keyword_clusters"),
        empty.select(count).scalar().alias("empty_clusters"),
    )


def phrase_routing(resolved: DataFrame) -> DataFrame:
    """Per chosen category: how many phrases landed there and how their cluster was found.

    ``resolved`` has one row per phrase with ``category``, ``fallback`` and
    ``cluster_source``.  Returns ``category, phrases, fallbacks,
    title_matches, dominant_matches, unclustered``; a grouped count that
    combines map-side.
    """
    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    source = F.col("cluster_source")
    return resolved.groupBy("category").agg(
        F.count(F.lit(1)).alias("phrases"),
        n(F.col("fallback")).alias("fallbacks"),
        n(source == "title").alias("title_matches"),
        n(source == "dominant").alias("dominant_matches"),
        n(source.isNull()).alias("unclustered"),
    )
