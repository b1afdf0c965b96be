"""End-to-end runs in one session: dump or catalog to index to recommendations.

Layout under the output root::

    products/                  the ingested product table
    category_words.parquet     the published index ...
    cluster_words.parquet
    sku_clusters.parquet
    models/clusters            the fitted feature and k-means pipeline
    recommendations/           one row per distinct query_id
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrina.config import IndexConfig, RecommendConfig
from vitrina.operators.recommend import recommend
from vitrina.plans.build import BuildReport, build_index, ingest_products
from vitrina.sources.index_store import index_complete


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def recommend_into(phrases: DataFrame, report: BuildReport, root: str, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """Recommend for all phrases against a built index and write the table."""
    index = report.index
    out = recommend(phrases, index.categories, index.products, index.clusters, config)
    path = _path(root, "recommendations")
    out.write.mode("overwrite").parquet(path)
    return phrases.sparkSession.read.parquet(path)


def index_and_recommend(
    catalog: DataFrame,
    stop_words,
    phrases: DataFrame,
    root: str,
    index_config: IndexConfig = IndexConfig(),
    config: RecommendConfig = RecommendConfig(),
    keep_index: bool = False,
) -> tuple[BuildReport, DataFrame]:
    """Build the index from a product table, then recommend for every phrase."""
    report = build_index(catalog, stop_words, root, index_config, overwrite=not keep_index)
    return report, recommend_into(phrases, report, root, config)


def run_catalog_seo(
    lines: DataFrame,
    stop_words,
    phrases: DataFrame,
    root: str,
    index_config: IndexConfig = IndexConfig(),
    config: RecommendConfig = RecommendConfig(),
    keep_index: bool = False,
    limit: int | None = None,
) -> tuple[BuildReport, DataFrame]:
    """Ingest dump lines, build the index and recommend for every phrase.

    Rejected lines are skipped; ``limit`` keeps the first accepted lines in
    file order.  With ``keep_index`` an index already under ``root`` is
    used as it is, and the lines are not read.
    """
    if keep_index and index_complete(lines.sparkSession, root):
        report = build_index(lines, stop_words, root, index_config, overwrite=False)
        return report, recommend_into(phrases, report, root, config)
    products = ingest_products(lines, _path(root, "products"), limit=limit)
    report = build_index(products, stop_words, root, index_config, overwrite=not keep_index)
    return report, recommend_into(phrases, report, root, config)
