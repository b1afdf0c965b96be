"""Index build: from a product table to the published keyword index.

Products are filtered to those with a category and deduplicated by
(raw_title, category); keywords are extracted once and checkpointed,
since the category branch, the k-means fit and the cluster branch all
read them.  The category branch does not depend on clustering.  The
three index tables are written under one root, replacing an earlier
index unless the caller asks to keep it, and the keyword step and the
fitted feature and k-means pipeline are saved beside them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitrina.config import IndexConfig
from vitrina.operators import clustering as cl
from vitrina.operators import ingest
from vitrina.operators import keywords as kw
from vitrina.operators import prepare
from vitrina.sources.index_store import Index, category_table_exists, index_complete, read_index, set_complete, write_index
from vitrina.sources.tsv import write_products_tsv


@dataclass(frozen=True)
class BuildReport:
    """What one build produced; ``rebuilt`` is False when an index was kept."""

    index: Index
    rebuilt: bool
    products: int
    categories: int
    clusters: int


def model_path(root: str) -> str:
    return f"{root.rstrip('/')}/models/clusters"


def keyword_model_path(root: str) -> str:
    return f"{root.rstrip('/')}/models/keywords"


def keyworded_products(products: DataFrame, stop_words, config: IndexConfig = IndexConfig()) -> DataFrame:
    """Categorised, deduplicated products with keywords, checkpointed.

    The category branch, the k-means fit and the cluster branch all read
    this one checkpoint.
    """
    deduped = prepare.dedup_products(prepare.filter_categorized(products))
    return cl.prepare_fit_input(kw.extract_keywords(deduped, stop_words), config)


def build_index(
    products: DataFrame,
    stop_words,
    root: str,
    config: IndexConfig = IndexConfig(),
    overwrite: bool = True,
) -> BuildReport:
    """Build and publish the index under ``root``; keep an existing one if ``overwrite`` is False."""
    spark = products.sparkSession
    if not overwrite and index_complete(spark, root):
        return _report(read_index(spark, root), rebuilt=False)
    keyworded = keyworded_products(products, stop_words, config)
    categories = kw.category_index(keyworded, config)
    model, featurized = cl.fit_clusters(keyworded, config, prepared=True)
    clustered = cl.assign_clusters(model, featurized)
    index = Index(categories, kw.cluster_keywords(clustered, config), cl.clustered_products(clustered))
    write_index(index, root, overwrite=True)
    cl.save_models(model, model_path(root))
    kw.keyword_model(stop_words).write().overwrite().save(keyword_model_path(root))
    return _report(read_index(spark, root), rebuilt=True)


def _report(index: Index, rebuilt: bool) -> BuildReport:
    count = F.count(F.lit(1))
    totals = index.products.agg(count.alias("products"), F.countDistinct("cluster_id").alias("clusters")).first()
    categories = index.categories.select(count).first()[0]
    return BuildReport(index, rebuilt, int(totals.products), int(categories), int(totals.clusters))


def build_category_index(
    products: DataFrame, stop_words, root: str | None = None, config: IndexConfig = IndexConfig(), overwrite: bool = True
) -> DataFrame:
    """The category table alone; written under ``root`` when given (kept if asked)."""
    spark = products.sparkSession
    if root is not None and not overwrite and category_table_exists(spark, root):
        return read_index(spark, root).categories
    deduped = prepare.dedup_products(prepare.filter_categorized(products))
    categories = kw.category_index(kw.extract_keywords(deduped, stop_words), config)
    if root is None:
        return categories
    path = f"{root.rstrip('/')}/category_words.parquet"
    set_complete(spark, root, False)  # the other tables belong to an earlier build
    categories.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_products(lines: DataFrame, path: str | None = None, fmt: str = "parquet", limit: int | None = None) -> DataFrame:
    """Ingest dump lines into the product table, '' read as NULL as on reload.

    With ``limit`` only the first ``limit`` accepted lines in file order are
    kept.  With ``path`` the table is written there (Parquet, or
    tab-separated text with ``fmt='tsv'``), replacing an earlier one, and
    read back.
    """
    return ingest_catalog(lines, path, fmt, limit)[0]


def ingest_catalog(
    lines: DataFrame, path: str | None = None, fmt: str = "parquet", limit: int | None = None
) -> tuple[DataFrame, dict | None]:
    """Like :func:`ingest_products`, also returning the run's counts when written.

    The counts (``lines`` read and ``accepted``) come from metrics observed
    during the write itself, so reporting them costs no extra pass.
    """
    if limit is not None:
        lines = ingest.limit_records(lines, limit)
    observation = Observation("ingest") if path is not None else None
    records = ingest.ingest_records(lines, observation).drop("shard", "line_no")
    if path is None:
        return ingest.empty_as_null(records), None
    spark = lines.sparkSession
    if fmt == "tsv":
        from vitrina.sources.tsv import read_products_tsv

        write_products_tsv(records, path)
        return read_products_tsv(spark, path), observation.get
    records.write.mode("overwrite").parquet(path)
    return ingest.empty_as_null(spark.read.parquet(path)), observation.get


def build_summary(lines: DataFrame, stop_words, config: IndexConfig = IndexConfig()) -> DataFrame:
    """One row: ``accepted, products, categories, clusters`` of one build from dump lines."""
    spark = lines.sparkSession
    accepted = ingest.accepted(ingest.decode_records(lines))
    accepted_count = accepted.select(F.count(F.lit(1))).first()[0]
    keyworded = keyworded_products(ingest_products(lines), stop_words, config)
    categories = kw.category_index(keyworded, config).select(F.count(F.lit(1))).first()[0]
    model, featurized = cl.fit_clusters(keyworded, config, prepared=True)
    totals = cl.assign_clusters(model, featurized).agg(
        F.count(F.lit(1)).alias("products"), F.countDistinct("cluster_id").alias("clusters")
    ).first()
    return spark.createDataFrame(
        [(int(accepted_count), int(totals.products), int(categories), int(totals.clusters))],
        "accepted bigint, products bigint, categories bigint, clusters bigint",
    )
