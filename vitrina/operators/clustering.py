"""TF-IDF features and k-means clustering of keyworded products.

Features follow the published model: ``text_keywords`` is lower-cased
and split on whitespace (so a product without keywords has one empty
word), hashed into 500 buckets with MurmurHash3 (seed 42), weighted by
``ln((N + 1) / (df + 1))`` for buckets in at least 5 products (else 0),
and not normalised.  k-means uses Euclidean distance, k = 30, seed 42, at
most 10 iterations and tolerance 1e-4.

k-means initialisation samples per partition, so the same rows in a
different layout can give different clusters.  Before fitting, products
are hash-partitioned on their key to a fixed count and sorted within
partitions; the fit then depends only on the rows.  k is lowered to the
number of distinct feature vectors when there are fewer, which plain
k-means does not survive; with fewer than two every product gets
cluster 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.config import IndexConfig
from vitrina.session import materialize

KEY = ("raw_title", "category")


@dataclass(frozen=True)
class ClusterModel:
    """The fitted feature model and, when two or more distinct vectors exist, k-means."""

    features: PipelineModel
    kmeans: KMeansModel | None

    def pipeline(self) -> PipelineModel:
        stages = list(self.features.stages) + ([self.kmeans] if self.kmeans is not None else [])
        return PipelineModel(stages=stages)


def feature_pipeline(config: IndexConfig = IndexConfig()) -> Pipeline:
    return Pipeline(
        stages=[
            Tokenizer(inputCol="text_keywords", outputCol="words"),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=config.num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=config.min_doc_freq),
        ]
    )


def fit_partitions(rows: int, config: IndexConfig = IndexConfig()) -> int:
    """Partition count of the fit layout for ``rows`` products."""
    if config.fit_partitions:
        return config.fit_partitions
    return max(config.fit_min_partitions, -(-rows // config.fit_rows_per_partition))


def fit_layout(keyworded: DataFrame, config: IndexConfig = IndexConfig(), rows: int | None = None) -> DataFrame:
    """Products in a layout that depends only on their rows.

    ``rows`` (the product count) sizes the layout; it is counted when not
    given.
    """
    if rows is None and not config.fit_partitions:
        rows = keyworded.count()
    n = fit_partitions(rows or 0, config)
    return keyworded.repartition(n, *KEY).sortWithinPartitions(*KEY)


def hashed_term_frequencies(keyworded: DataFrame, config: IndexConfig = IndexConfig()) -> DataFrame:
    """Adds ``words`` and the term-frequency vector ``tf`` (nothing to fit)."""
    return _hashing(config).transform(keyworded)


def _hashing(config: IndexConfig) -> PipelineModel:
    return PipelineModel(
        stages=[
            Tokenizer(inputCol="text_keywords", outputCol="words"),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=config.num_features),
        ]
    )


def vector_as_map(col: str, keys_from: str | None = None) -> F.Column:
    """A vector column as ``map<int,double>`` of its non-zero entries.

    With ``keys_from`` the keys are the non-zero entries of that other
    vector instead (a TF-IDF weight is 0 where the bucket's IDF is 0).
    """
    values = vector_to_array(F.col(col))
    keys_of = vector_to_array(F.col(keys_from)) if keys_from else values
    pairs = F.zip_with(values, keys_of, lambda v, k: F.struct(v.alias("value"), (k != 0).alias("held")))
    placed = F.transform(pairs, lambda p, i: F.struct(i.alias("bucket"), p["value"].alias("value"), p["held"].alias("held")))
    held = F.filter(placed, lambda p: p["held"])
    return F.map_from_entries(F.transform(held, lambda p: F.struct(p["bucket"], p["value"])))


def distinct_vectors(featurized: DataFrame, at_most: int, col: str = "features") -> int:
    """The number of distinct feature vectors, counted up to ``at_most``.

    Vectors are compared as points, through two independent hashes of the
    dense values.  The distinct step combines map-side, so only distinct
    hashes per task are shuffled.
    """
    dense = vector_to_array(F.col(col))
    return featurized.select(F.xxhash64(dense).alias("h1"), F.hash(dense).alias("h2")).distinct().limit(at_most).count()


def prepare_fit_input(keyworded: DataFrame, config: IndexConfig = IndexConfig()) -> DataFrame:
    """Keyworded products checkpointed to the shared checkpoint folder."""
    return materialize(keyworded)


def fit_features(
    keyworded: DataFrame, config: IndexConfig = IndexConfig(), prepared: bool = False
) -> tuple[PipelineModel, DataFrame]:
    """Fit the feature model on all products; return it and the featurized rows.

    The products are checkpointed once (skipped when ``prepared`` says
    :func:`prepare_fit_input` already ran), counted there to size the
    layout, laid out, and hashed into term frequencies.  These are
    checkpointed too, which keeps the layout and leaves nothing cached: the
    IDF fit, the feature transform, k-means and the assignment all read
    that one table.
    """
    base = keyworded if prepared else prepare_fit_input(keyworded, config)
    laid_out = fit_layout(base, config, None if config.fit_partitions else base.count())
    hashing = _hashing(config)
    tf = materialize(hashing.transform(laid_out).drop("words"))
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=config.min_doc_freq).fit(tf)
    return PipelineModel(stages=list(hashing.stages) + [idf]), idf.transform(tf)


def fit_kmeans(featurized: DataFrame, distinct: int, config: IndexConfig = IndexConfig()) -> KMeansModel | None:
    """k-means with ``config.k`` clusters, or as many as there are ``distinct`` vectors; None below two."""
    if distinct < 2:
        return None
    estimator = KMeans(
        k=min(config.k, distinct),
        seed=config.seed,
        maxIter=config.max_iter,
        tol=config.tol,
        featuresCol="features",
        predictionCol="cluster_id",
    )
    return estimator.fit(featurized)


def fit_clusters(
    keyworded: DataFrame, config: IndexConfig = IndexConfig(), prepared: bool = False
) -> tuple[ClusterModel, DataFrame]:
    """Fit features and k-means on all products; return the model and featurized rows."""
    features, featurized = fit_features(keyworded, config, prepared)
    return ClusterModel(features, fit_kmeans(featurized, distinct_vectors(featurized, config.k), config)), featurized


def assign_clusters(model: ClusterModel, featurized: DataFrame) -> DataFrame:
    """Adds ``cluster_id`` (int): the nearest centre, or 0 without a k-means model."""
    if model.kmeans is None:
        return featurized.withColumn("cluster_id", F.lit(0))
    return model.kmeans.transform(featurized).withColumn("cluster_id", F.col("cluster_id").cast("int"))


def apply_model(model: PipelineModel, keyworded: DataFrame) -> DataFrame:
    """Label products with a saved feature-and-cluster pipeline."""
    out = model.transform(keyworded)
    if "cluster_id" not in out.columns:
        out = out.withColumn("cluster_id", F.lit(0))
    return out.withColumn("cluster_id", F.col("cluster_id").cast("int"))


def clustered_products(clustered: DataFrame) -> DataFrame:
    """The published product table: ``sku_id, category, raw_title, cluster_id``."""
    return clustered.select("sku_id", "category", "raw_title", F.col("cluster_id").cast("int").alias("cluster_id"))


def cluster_silhouette(clustered: DataFrame) -> DataFrame:
    """One row: ``silhouette, products, clusters`` (squared Euclidean).

    Spark's evaluator needs two clusters; a single cluster scores 0.
    """
    stats = clustered.agg(F.count(F.lit(1)).alias("products"), F.countDistinct("cluster_id").alias("clusters")).first()
    if stats.clusters >= 2:
        score = ClusteringEvaluator(
            featuresCol="features",
            predictionCol="cluster_id",
            metricName="silhouette",
            distanceMeasure="squaredEuclidean",
        ).evaluate(clustered)
    else:
        score = 0.0
    spark = clustered.sparkSession
    return spark.createDataFrame(
        [(float(score), int(stats.products), int(stats.clusters))], "silhouette double, products bigint, clusters bigint"
    )


def save_models(model: ClusterModel, path: str) -> None:
    """Overwrite the saved feature-and-cluster pipeline at ``path``."""
    model.pipeline().write().overwrite().save(path)


def load_models(path: str) -> PipelineModel:
    return PipelineModel.load(path)
