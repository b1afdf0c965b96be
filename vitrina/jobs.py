"""Runnable jobs over a data folder.

Each function takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns the job's result as a lazy
DataFrame.  Jobs that publish tables take an output root as a keyword
argument; without one they write under a fresh folder inside the
session's checkpoint directory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.config import IndexConfig
from vitrina.operators import keywords as kw
from vitrina.operators import clustering as cl
from vitrina.operators import category_names, ingest, matching, prepare
from vitrina.operators import recommend as rec
from vitrina.sources.index_store import read_index
from vitrina.tables import read_table

log = logging.getLogger(__name__)


def _products(spark: SparkSession, root: str) -> DataFrame:
    return prepare.products(read_table(spark, root, "catalog"))


def _keyworded(spark: SparkSession, root: str) -> DataFrame:
    return kw.extract_keywords(_products(spark, root), read_table(spark, root, "stop_words"))


def _normalized(spark: SparkSession, root: str) -> DataFrame:
    text = prepare.compose_full_text(_products(spark, root))
    return kw.normalize_text(kw.tokenize(text))


# ---------------------------------------------------------------- products


def filter_categorized(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows that have a category (NULL and '' dropped)."""
    return prepare.filter_categorized(read_table(spark, root, "catalog"))


def dedup_products(spark: SparkSession, root: str) -> DataFrame:
    """One product per (raw_title, category)."""
    return _products(spark, root)


def compose_full_text(spark: SparkSession, root: str) -> DataFrame:
    """Title and description joined by one space per product."""
    return prepare.compose_full_text(_products(spark, root)).select("sku_id", "category", "raw_title", "full_text")


def tokenize_text(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace tokens of each product's text."""
    return _normalized(spark, root).select("sku_id", "category", "raw_title", "tokens")


def normalize_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased, letters-only tokens of each product."""
    return _normalized(spark, root).select("sku_id", "category", "raw_title", "normalized")


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Normalized tokens without stop words."""
    return _keyworded(spark, root).select("sku_id", "category", "raw_title", "keywords")


def extract_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keyword list and space-joined keyword text per product."""
    return _keyworded(spark, root)


def explode_keywords(spark: SparkSession, root: str) -> DataFrame:
    """One row per keyword occurrence of three or more characters."""
    return kw.explode_keywords(_keyworded(spark, root), ["sku_id", "category", "raw_title"], IndexConfig().min_word_len)


def keyword_counts_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Keyword occurrences per category and word."""
    return kw.keyword_counts_by(_keyworded(spark, root), "category")


def category_top_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent keywords per category and their total count."""
    return kw.category_top_keywords(_keyworded(spark, root))


def category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated products per category."""
    return kw.category_product_counts(_products(spark, root))


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """The category keyword index built from the catalog (not written)."""
    return kw.category_index(_keyworded(spark, root))


# ------------------------------------------------------- published index


def top_categories(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n largest categories of the published index, ranked 1..n."""
    from vitrina.operators.summary import top_categories as top

    return top(read_index(spark, root).categories, n)


def index_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the published index: products, categories, clusters."""
    from vitrina.operators.summary import index_summary as summary

    return summary(read_index(spark, root))


def index_changes(spark: SparkSession, root: str) -> DataFrame:
    """What an index built from the catalog would change in the published one, which stays as it is."""
    from vitrina.operators.index_changes import index_changes as changes

    return changes(category_index(spark, root), read_table(spark, root, "category_words"))


def keywords_of_popular_products(spark: SparkSession, root: str) -> DataFrame:
    """Keywords of each category with the share of much-reviewed products among those that have them."""
    from vitrina.operators.popular_keywords import popular_keywords

    return popular_keywords(read_table(spark, root, "catalog"), read_table(spark, root, "stop_words"))


# -------------------------------------------------------- phrase matching


def category_matching_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How often matching finds a product's own category from its title, and what it takes it for."""
    from vitrina.operators.matching_accuracy import matching_accuracy

    return matching_accuracy(read_table(spark, root, "sku_clusters"), read_table(spark, root, "category_words"))


def search_keyword_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stems searched for in each category, with the part of its products whose texts have them."""
    from vitrina.operators.keyword_gaps import keyword_gaps

    tables = (read_table(spark, root, name) for name in ("search_phrases", "category_words"))
    return keyword_gaps(*tables, _products(spark, root), read_table(spark, root, "stop_words"))


def _phrases(spark: SparkSession, root: str) -> DataFrame:
    return matching.distinct_phrases(read_table(spark, root, "search_phrases"))


def _chosen(spark: SparkSession, root: str) -> DataFrame:
    return matching.best_category(_phrases(spark, root), read_index(spark, root).categories)


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    index = read_index(spark, root)
    return rec.resolved_phrases(read_table(spark, root, "search_phrases"), index.categories, index.products, index.clusters)


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return rec.seo_texts(_resolved(spark, root))


def stem_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every word of every distinct phrase with its stem."""
    return matching.stem_terms(_phrases(spark, root))


def category_stems(spark: SparkSession, root: str) -> DataFrame:
    """Every word of every category name with its stem."""
    return matching.category_stems(read_index(spark, root).categories)


def category_keyword_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of published categories that share top keywords, with how many."""
    return category_names.keyword_overlap(read_index(spark, root).categories)


def category_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of one category name in the dump, each with the spelling to keep."""
    return category_names.name_variants(ingest_records(spark, root).select("category"))


def score_categories(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the categories sharing a stem with each phrase."""
    return matching.score_categories(_phrases(spark, root), read_index(spark, root).categories)


def best_category(spark: SparkSession, root: str) -> DataFrame:
    """The chosen category of each phrase, with its score or the fallback flag."""
    return _chosen(spark, root).select("query_id", "category", "product_count", "score", "fallback")


def fallback_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Phrases that fall back to the largest category."""
    return matching.fallback_phrases(_chosen(spark, root))


def phrase_categories_from_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Category of every phrase, scored against the index built from the catalog.

    Scoring reads the category table several times, so the built index is
    checkpointed once instead of being rebuilt from the catalog each time.
    """
    from vitrina.session import materialize

    categories = materialize(kw.category_index(_keyworded(spark, root)))
    chosen = matching.best_category(_phrases(spark, root), categories)
    return chosen.select("query_id", "category", "product_count", "fallback")


def match_title_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Cluster found through a title of the chosen category."""
    return rec.match_title_cluster(_chosen(spark, root), read_index(spark, root).products)


def dominant_cluster(spark: SparkSession, root: str) -> DataFrame:
    """The most common cluster of each category."""
    return rec.dominant_cluster(read_index(spark, root).products)


def resolve_cluster(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each phrase and where it came from."""
    resolved = rec.resolve_cluster(_chosen(spark, root), read_index(spark, root).products)
    return resolved.select("query_id", "category", "cluster_id", F.col("cluster_source").alias("source"))


def lookup_cluster_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The keyword list of each phrase's cluster."""
    return _resolved(spark, root).select("query_id", "cluster_id", "cluster_keywords")


def merge_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Category keywords followed by new cluster keywords."""
    return rec.merge_keywords(_resolved(spark, root)).select("query_id", "category", "all_keywords")


def candidate_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Up to eight merged keywords not contained in the category name."""
    return _texts(spark, root).select("query_id", "category", "candidates")


def sample_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Up to three randomly drawn candidates per phrase."""
    return _texts(spark, root).select("query_id", "selected")


def lead_adjective(spark: SparkSession, root: str) -> DataFrame:
    """The first adjective-like candidate per phrase."""
    return _texts(spark, root).select("query_id", "adjective")


def base_phrase(spark: SparkSession, root: str) -> DataFrame:
    """Each phrase trimmed and capitalised for display."""
    return rec.base_phrase(_phrases(spark, root)).select("query_id", "base")


def seo_title(spark: SparkSession, root: str) -> DataFrame:
    """The SEO title of each phrase."""
    return _texts(spark, root).select("query_id", "seo_title")


def seo_description(spark: SparkSession, root: str) -> DataFrame:
    """The SEO description of each phrase."""
    return _texts(spark, root).select("query_id", "seo_description")


def phrase_routing_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Phrases per chosen category, with fallbacks and how clusters were found."""
    from vitrina.operators.summary import phrase_routing

    return phrase_routing(_resolved(spark, root))


def recommend_seo(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Category, cluster, keywords and SEO texts for every distinct phrase.

    The table is written to ``out``, or to a new scratch folder, and read back.
    """
    return _stored(rec.recommendation_columns(_texts(spark, root)), "recommendations", out)


def recommend_category_only(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations from the category table alone (no products, no clusters)."""
    from vitrina.sources.index_store import SCHEMAS, CLUSTER_TABLE, PRODUCT_TABLE

    categories = read_index(spark, root).categories
    products = spark.createDataFrame([], SCHEMAS[PRODUCT_TABLE])
    clusters = spark.createDataFrame([], SCHEMAS[CLUSTER_TABLE])
    resolved = rec.resolved_phrases(read_table(spark, root, "search_phrases"), categories, products, clusters)
    texts = rec.seo_texts(resolved)
    return texts.select("query_id", "category", "product_count", "seo_title", "seo_description")


# ------------------------------------------------------------------ ingest


def _lines(spark: SparkSession, root: str) -> DataFrame:
    from vitrina.sources.raw_lines import lines_from_table

    return lines_from_table(read_table(spark, root, "product_lines"))


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    return ingest.accepted(ingest.decode_records(ingest.spread(_lines(spark, root))))


def ingest_records(spark: SparkSession, root: str) -> DataFrame:
    """Accepted dump lines as ``shard, line_no`` and the nine product columns."""
    return ingest.ingest_records(_lines(spark, root))


def ingest_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The nine-column product table of the dump, replacing an earlier one at ``out``.

    The counts of lines read and accepted are logged.
    """
    from vitrina.plans.build import ingest_catalog as build

    products, counts = build(_lines(spark, root), _out(spark, "products", out))
    log.info("read %(lines)d lines, accepted %(accepted)d", counts)
    texts = ["category", "raw_title", "description", "brand", "colors"]
    return products.fillna("", texts)


def quarantine_rejected_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every rejected dump line with the reason, as a quarantine table."""
    return _stored(ingest.quarantine(_lines(spark, root)), "quarantine", out)


def rejections_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Rejected dump lines counted per shard and reason."""
    return ingest.rejections_by_reason(_lines(spark, root))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per shard: lines read, accepted, rejected and distinct ids."""
    return ingest.ingest_summary(_lines(spark, root))


def resolve_product_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Id, category, title and brand chosen among their alias keys."""
    return ingest.resolve_aliases(ingest.decode_records(ingest.spread(_lines(spark, root))))


def clean_product_text(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned text fields of each accepted record."""
    return _accepted(spark, root).select(
        "shard",
        "line_no",
        ingest.clean_alias(*ingest.ALIASES["category"]).alias("category"),
        ingest.clean_alias(*ingest.ALIASES["raw_title"]).alias("raw_title"),
        ingest.clean_key("description").alias("description"),
        ingest.clean_alias(*ingest.ALIASES["brand"]).alias("brand"),
    )


def convert_price(spark: SparkSession, root: str) -> DataFrame:
    """Prices of accepted records in roubles."""
    return _accepted(spark, root).select("shard", "line_no", ingest.convert_price())


def default_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rating and review count of accepted records."""
    return _accepted(spark, root).select(
        "shard", "line_no", ingest.default_metric("rating", integral=False), ingest.default_metric("feedbacks", integral=True)
    )


def flatten_colors(spark: SparkSession, root: str) -> DataFrame:
    """Colour lists of accepted records as one text."""
    return _accepted(spark, root).select("shard", "line_no", ingest.flatten_colors())


def ingest_first_accepted(spark: SparkSession, root: str, n: int = 1_000_000) -> DataFrame:
    """Product rows of the first n accepted dump lines in file order."""
    limited = ingest.limit_records(_lines(spark, root), n)
    records = ingest.ingest_records(limited)
    return records.select(*[c for c in records.columns if c not in ("shard", "line_no")], "shard", "line_no")


def export_products_tsv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the catalog as tab-separated text and read it back with its schema."""
    from vitrina.session import scratch_path
    from vitrina.sources.tsv import read_products_tsv, write_products_tsv

    path = out or scratch_path(spark, "products-tsv")
    write_products_tsv(read_table(spark, root, "catalog"), path)
    return read_products_tsv(spark, path)


# -------------------------------------------------------------- clustering


def _clustered(spark: SparkSession, root: str, config: IndexConfig = IndexConfig()):
    model, featurized = cl.fit_clusters(_keyworded(spark, root), config)
    return model, cl.assign_clusters(model, featurized)


def hashed_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Keyword counts per hash bucket (of 500) for each product."""
    tf = cl.hashed_term_frequencies(_keyworded(spark, root))
    return tf.select("sku_id", "category", "raw_title", cl.vector_as_map("tf").alias("tf"))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of each product's non-empty buckets."""
    keyworded = _keyworded(spark, root)
    featurized = cl.feature_pipeline().fit(keyworded).transform(keyworded)
    return featurized.select("sku_id", "category", "raw_title", cl.vector_as_map("features", "tf").alias("features"))



def fit_product_clusters(spark: SparkSession, root: str, model_path: str | None = None, out: str | None = None) -> DataFrame:
    """k-means cluster of every product; the table and the fitted model are saved."""
    from vitrina.session import scratch_path

    model, clustered = _clustered(spark, root)
    cl.save_models(model, model_path or scratch_path(spark, "cluster-model"))
    return _stored(cl.clustered_products(clustered), "clustered-products", out)


def publish_clustered_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each deduplicated product with its cluster and read it back."""
    from vitrina.session import scratch_path

    _, clustered = _clustered(spark, root)
    path = out or scratch_path(spark, "sku-clusters")
    cl.clustered_products(clustered).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cluster_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of the product clustering."""
    _, clustered = _clustered(spark, root)
    return cl.cluster_silhouette(clustered)


def choose_cluster_count(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Clusterings with 10 to 50 clusters compared; the best one's model is saved."""
    from vitrina.operators.cluster_count import compare_cluster_counts

    compared, model = compare_cluster_counts(_keyworded(spark, root))
    cl.save_models(model, _out(spark, "best-cluster-model", model_path))
    return compared


def fill_missing_categories(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """A category suggested for every product without one, learnt from the other products.

    Every fifth item is held out and gets a suggestion too, which measures
    the model; the share that is right is logged.  The model is saved.
    """
    from vitrina.operators.category_model import fill_categories, share_right

    suggestions, model = fill_categories(read_table(spark, root, "catalog"), F.col("sku_id") % 5 == 0)
    if model is not None:
        model.write().overwrite().save(_out(spark, "category-model", model_path))
    suggestions = _stored(suggestions, "suggested-categories", None)
    log.info("share of held-out products suggested right: %s", share_right(suggestions))
    return suggestions


def reload_cluster_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Cluster ids from the fit and from the saved-and-reloaded model."""
    from vitrina.session import scratch_path

    model, clustered = _clustered(spark, root)
    path = model_path or scratch_path(spark, "cluster-model")
    cl.save_models(model, path)
    fitted = clustered.select("sku_id", "category", "raw_title", "text_keywords", F.col("cluster_id").alias("_fit"))
    reloaded = cl.apply_model(cl.load_models(path), fitted)
    return reloaded.select(
        "sku_id", "category", "raw_title", F.col("_fit").alias("cluster_id"), F.col("cluster_id").alias("reloaded_cluster_id")
    )


def keyword_counts_by_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Keyword occurrences per cluster and word."""
    _, clustered = _clustered(spark, root)
    counts = kw.keyword_counts_by(clustered, "cluster_id")
    return counts.select(F.col("cluster_id").cast("int"), "word", "count")


def cluster_top_keywords(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ten most frequent keywords of each cluster, as the cluster keyword table."""
    _, clustered = _clustered(spark, root)
    return _stored(kw.cluster_keywords(clustered), "cluster-words", out)


# ------------------------------------------------------- end-to-end plans


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    from vitrina.session import scratch_path

    return out or scratch_path(spark, name)


def _stored(df: DataFrame, name: str, out: str | None) -> DataFrame:
    """``df`` as written to ``out`` or to a new scratch folder."""
    path = _out(df.sparkSession, name, out)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_catalog_index(spark: SparkSession, root: str, out: str | None = None, keep: bool = False) -> DataFrame:
    """Full index build from the catalog; returns the published category table."""
    from vitrina.plans.build import build_index

    report = build_index(read_table(spark, root, "catalog"), read_table(spark, root, "stop_words"), _out(spark, "index", out), overwrite=not keep)
    log.info("%d products, %d categories, %d clusters", report.products, report.categories, report.clusters)
    return report.index.categories


def build_category_index(spark: SparkSession, root: str, out: str | None = None, keep: bool = False) -> DataFrame:
    """Category keyword index from the catalog, written and read back."""
    from vitrina.plans.build import build_category_index as build

    return build(read_table(spark, root, "catalog"), read_table(spark, root, "stop_words"), _out(spark, "index", out), overwrite=not keep)


def dump_category_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the dump, write the product table, and build the category index from it."""
    from vitrina.plans.build import build_category_index as build
    from vitrina.plans.build import ingest_products

    target = _out(spark, "dump-index", out)
    products = ingest_products(_lines(spark, root), f"{target}/products")
    return build(products, read_table(spark, root, "stop_words"), target)


def build_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accepted records, products, categories and clusters of one build from the dump."""
    from vitrina.plans.build import build_summary as summary

    return summary(_lines(spark, root), read_table(spark, root, "stop_words"))


def run_catalog_seo(spark: SparkSession, root: str, out: str | None = None, keep_index: bool = False) -> DataFrame:
    """Dump to product table to index to recommendations, in one session."""
    from vitrina.plans.catalog_seo import run_catalog_seo as run

    _, recs = run(
        _lines(spark, root), read_table(spark, root, "stop_words"), read_table(spark, root, "search_phrases"),
        _out(spark, "catalog-seo", out), keep_index=keep_index,
    )
    return recs


def index_and_recommend(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Index built from the catalog, then recommendations for every phrase."""
    from vitrina.plans.catalog_seo import index_and_recommend as run

    _, recs = run(
        read_table(spark, root, "catalog"), read_table(spark, root, "stop_words"), read_table(spark, root, "search_phrases"),
        _out(spark, "index-recommend", out),
    )
    return recs


def ingest_append(spark: SparkSession, root: str, out: str | None = None, shards_per_batch: int | None = None) -> DataFrame:
    """Dump ingested shard batch by shard batch into one appended text table."""
    from vitrina.plans.append import ingest_append as run

    return run(_lines(spark, root), _out(spark, "products-append", out), shards_per_batch)


def current_products(spark: SparkSession, root: str, out: str | None = None, shards_per_batch: int | None = None) -> DataFrame:
    """Newest record of every item, kept while shards arrive batch by batch.

    Merges into the table at ``out`` if there is one.
    """
    from vitrina.plans.current import merge_shards

    return merge_shards(_lines(spark, root), _out(spark, "current-products", out), shards_per_batch)


def publish_index(spark: SparkSession, root: str, out: str | None = None, keep: bool = False) -> DataFrame:
    """Write the three given index tables under one root and count them read back."""
    from vitrina.sources.index_store import Index, read_back_counts, write_index

    given = read_index(spark, root)
    target = _out(spark, "published-index", out)
    write_index(Index(given.categories, given.clusters, given.products), target, overwrite=not keep)
    return read_back_counts(spark, target)


def load_index(spark: SparkSession, root: str) -> DataFrame:
    """Presence and row count of each index table; fails without a category table."""
    from vitrina.sources.index_store import load_status

    return load_status(spark, root)
