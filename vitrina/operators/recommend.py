"""Recommendation for a table of search phrases against the published index.

Per phrase: a category (see :mod:`vitrina.operators.matching`), a
cluster, the merged keywords, an SEO title and an SEO description.  The
whole table is one lazy plan; nothing is collected to the driver.

Cluster choice.  The phrase words longer than three characters are tried
in order, lower-cased and unstemmed; the first one that is a substring of
the lower-cased title of some product of the chosen category decides, and
the lowest cluster id among those products is taken.  Otherwise the
category's most common cluster (ties: lowest id) is used, and with no
products the cluster is NULL.

The substring test is answered without pairing every word with every
product of its category, which would be quadratic in a large category.
A word has no whitespace, so it matches a title exactly when it is a
substring of one of the title's whitespace tokens, and then that token
contains the word's first four characters.  Products are reduced to
distinct (category, token) with their lowest cluster, each token is
expanded to its 4-grams, and distinct (category, word) pairs of the
phrases are equi-joined on (category, first 4-gram) before the exact
``contains`` check.  Both sides are deduplicated vocabularies, so their
size follows the number of distinct words, not of products or phrases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.config import RecommendConfig
from vitrina.functions.text import capitalize, split_ws, strip_ws
from vitrina.operators.matching import best_category, bounded_broadcast, distinct_phrases
from vitrina.session import materialize

GRAM = 4


# ------------------------------------------------------------ cluster choice


def dominant_cluster(products: DataFrame) -> DataFrame:
    """``category, cluster_id, products``: the most common cluster per category.

    Counting per (category, cluster) combines map-side, so a category
    holding a large share of the products costs one partial row per task.
    """
    counts = products.groupBy("category", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("category").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("cluster_id"))).alias("_best"),
        F.sum("n").alias("products"),
    )
    return best.select("category", F.col("_best.cluster_id").cast("int").alias("cluster_id"), "products")


def title_token_grams(products: DataFrame, gram: int = GRAM) -> DataFrame:
    """``category, gram, token, cluster_id``: 4-grams of distinct title tokens.

    ``cluster_id`` is the lowest cluster among the category's products
    whose lower-cased title has the token.  NULL titles have no tokens.
    """
    tokens = products.filter(F.col("raw_title").isNotNull()).select(
        "category", "cluster_id", F.explode(F.array_distinct(split_ws(F.lower("raw_title")))).alias("token")
    )
    per_token = tokens.filter(F.length("token") >= gram).groupBy("category", "token").agg(
        F.min("cluster_id").alias("cluster_id")
    )
    starts = F.sequence(F.lit(1), F.length("token") - (gram - 1))
    grams = F.array_distinct(F.transform(starts, lambda i: F.substring("token", i, gram)))
    return per_token.select("category", F.explode(grams).alias("gram"), "token", "cluster_id")


@dataclass(frozen=True)
class ProductLookups:
    """Tables derived from the published products that recommendation reads.

    ``grams`` is :func:`title_token_grams` and ``dominant`` is
    :func:`dominant_cluster`.  A batch run derives them inside its plan; a
    stream derives them once and checkpoints them, so micro-batches do not
    re-read the whole product table.
    """

    grams: DataFrame
    dominant: DataFrame


def product_lookups(products: DataFrame) -> ProductLookups:
    return ProductLookups(title_token_grams(products), dominant_cluster(products))


def title_word_hits(words: DataFrame, grams: DataFrame, gram: int = GRAM) -> DataFrame:
    """``category, word, cluster_id``: words found in some title of their category.

    ``words`` has ``category, word`` with words of at least ``gram``
    characters and ``grams`` is :func:`title_token_grams` of the products;
    ``cluster_id`` is the lowest cluster among matching titles.

    The grams grow with the vocabulary of the titles.  Spark guesses their
    size from that of the products' compressed files, which is far too low,
    so the hint keeps it from sending them to every task.
    """
    wanted = words.select("category", "word").distinct().withColumn("gram", F.substring("word", 1, gram))
    candidates = wanted.join(grams.hint("merge"), ["category", "gram"])
    found = candidates.filter(F.col("token").contains(F.col("word")))
    return found.groupBy("category", "word").agg(F.min("cluster_id").alias("cluster_id"))


def match_title_cluster(
    chosen: DataFrame,
    products: DataFrame,
    config: RecommendConfig = RecommendConfig(),
    lookups: ProductLookups | None = None,
) -> DataFrame:
    """``query_id, category, word, cluster_id`` for phrases with a title match."""
    grams = lookups.grams if lookups is not None else title_token_grams(products, GRAM)
    words = chosen.filter(F.col("category").isNotNull()).select(
        "query_id", "category", F.posexplode("words").alias("pos", "word")
    ).filter(F.length("word") >= config.title_word_min_len)
    hits = title_word_hits(words, grams, GRAM)
    matched = words.join(hits, ["category", "word"])
    first = matched.groupBy("query_id").agg(
        F.min(F.struct("pos", "category", "word", "cluster_id")).alias("_first")
    )
    return first.select(
        "query_id",
        F.col("_first.category").alias("category"),
        F.col("_first.word").alias("word"),
        F.col("_first.cluster_id").cast("int").alias("cluster_id"),
    )


def resolve_cluster(
    chosen: DataFrame,
    products: DataFrame,
    config: RecommendConfig = RecommendConfig(),
    lookups: ProductLookups | None = None,
) -> DataFrame:
    """Add ``cluster_id`` and ``cluster_source`` ('title', 'dominant' or NULL)."""
    lookups = lookups or product_lookups(products)
    title = match_title_cluster(chosen, products, config, lookups)
    title = title.select("query_id", F.col("cluster_id").alias("_title_cluster"))
    dominant = lookups.dominant.select("category", F.col("cluster_id").alias("_dominant_cluster"))
    out = chosen.join(title, "query_id", "left").join(dominant, "category", "left")
    source = (
        F.when(F.col("_title_cluster").isNotNull(), F.lit("title"))
        .when(F.col("_dominant_cluster").isNotNull(), F.lit("dominant"))
    )
    out = out.withColumn("cluster_id", F.coalesce("_title_cluster", "_dominant_cluster").cast("int"))
    out = out.withColumn("cluster_source", source)
    return out.drop("_title_cluster", "_dominant_cluster")


def lookup_cluster_keywords(resolved: DataFrame, clusters: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """Add ``cluster_keywords``: the cluster's words, empty with no cluster or row.

    Cluster 0 is an ordinary cluster.  The cluster table has one row per
    cluster (at most k), so it is broadcast behind a row-count check.
    """
    table = bounded_broadcast(
        clusters.select(F.col("cluster_id").cast("int").alias("cluster_id"), F.col("cluster_keywords").alias("_ck")),
        config.broadcast_rows,
    )
    out = resolved.join(table, "cluster_id", "left")
    out = out.withColumn("cluster_keywords", F.coalesce(F.col("_ck"), F.array().cast("array<string>")))
    return out.drop("_ck")


# ---------------------------------------------------------- keyword choice


def merge_keywords(df: DataFrame) -> DataFrame:
    """``all_keywords``: category words in order, then new cluster words in order."""
    top = F.coalesce(F.col("top_keywords"), F.array().cast("array<string>"))
    extra = F.filter(F.array_distinct("cluster_keywords"), lambda w: ~F.array_contains(top, w))
    return df.withColumn("all_keywords", F.concat(top, extra))


def candidate_keywords(df: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """``candidates``: the first 8 merged words not contained in the category name."""
    name = F.lower(F.coalesce(F.col("category"), F.lit("")))
    kept = F.filter("all_keywords", lambda w: ~name.contains(F.lower(w)))
    return df.withColumn("candidates", F.slice(kept, 1, config.candidates))


def sample_keywords(df: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """``selected``: up to three candidates in a seeded random order.

    Each candidate position is ranked by the MD5 of (seed, query_id,
    position), which draws distinct positions uniformly without
    replacement and repeats across runs.  With no candidates, the first
    three category words are taken.
    """
    keyed = F.transform(
        "candidates",
        lambda w, i: F.struct(
            F.md5(F.concat_ws(":", F.lit(str(config.seed)), F.col("query_id").cast("string"), i.cast("string"))).alias("h"),
            i.alias("i"),
            w.alias("w"),
        ),
    )
    drawn = F.slice(F.transform(F.array_sort(keyed), lambda s: s["w"]), 1, config.selected)
    top = F.coalesce(F.col("top_keywords"), F.array().cast("array<string>"))
    return df.withColumn("selected", F.when(F.size("candidates") > 0, drawn).otherwise(F.slice(top, 1, config.selected)))


def lead_adjective(df: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """``adjective``: the first candidate with an adjective ending, else NULL."""
    endings = "|".join(config.language.adjective_endings)
    adjectives = F.filter("candidates", lambda w: w.rlike(f"(?s)(?:{endings})$"))
    return df.withColumn("adjective", F.try_element_at(adjectives, F.lit(1)))


def base_phrase(df: DataFrame) -> DataFrame:
    """``base``: the phrase trimmed, first character upper-case, the rest lower-case."""
    return df.withColumn("base", capitalize(strip_ws(F.coalesce(F.col("query"), F.lit("")))))


def seo_title(df: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """``seo_title``: '[Adjective ]base — selected | category'."""
    lang = config.language
    body = F.concat(
        F.col("base"), F.lit(lang.title_dash), F.array_join("selected", " "), F.lit(lang.title_bar), F.col("category")
    )
    with_adj = F.concat(capitalize(F.col("adjective")), F.lit(" "), body)
    return df.withColumn("seo_title", F.when(F.col("adjective").isNotNull(), with_adj).otherwise(body))


def seo_description(df: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """``seo_description``: the cluster form whenever a cluster was resolved."""
    lang = config.language
    head = F.concat(F.col("base"), F.lit(lang.desc_category), F.col("category"))
    clustered = F.concat(
        head,
        F.lit(lang.desc_cluster),
        F.col("cluster_id").cast("string"),
        F.lit(lang.desc_cluster_words),
        F.array_join(F.slice("all_keywords", 1, config.desc_all_keywords), ", "),
        F.lit(lang.desc_end),
    )
    top = F.coalesce(F.col("top_keywords"), F.array().cast("array<string>"))
    plain = F.concat(
        head,
        F.lit(lang.desc_count_open),
        F.col("product_count").cast("string"),
        F.lit(lang.desc_count_close),
        F.array_join(F.slice(top, 1, config.desc_top_keywords), ", "),
        F.lit(lang.desc_end),
    )
    return df.withColumn("seo_description", F.when(F.col("cluster_id").isNotNull(), clustered).otherwise(plain))


def seo_texts(resolved: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """All keyword-choice and text columns for phrases with category and cluster."""
    out = merge_keywords(resolved)
    out = candidate_keywords(out, config)
    out = sample_keywords(out, config)
    out = lead_adjective(out, config)
    out = base_phrase(out)
    out = seo_title(out, config)
    return seo_description(out, config)


def _first(c: str, n: int) -> Column:
    return F.slice(F.coalesce(F.col(c), F.array().cast("array<string>")), 1, n)


def recommendation_columns(texts: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """The published recommendation row of each phrase."""
    return texts.select(
        "query_id",
        "query",
        "category",
        "product_count",
        F.col("cluster_id").cast("int").alias("cluster_id"),
        _first("top_keywords", config.output_keywords).alias("category_keywords"),
        _first("cluster_keywords", config.output_keywords).alias("cluster_keywords"),
        "seo_title",
        "seo_description",
    )


def resolved_phrases(
    search_phrases: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    clusters: DataFrame,
    config: RecommendConfig = RecommendConfig(),
    lookups: ProductLookups | None = None,
) -> DataFrame:
    """Distinct phrases with category, cluster and cluster keywords.

    The chosen categories are read twice, for the title match and for the
    final join, so they are checkpointed once rather than scored twice.
    """
    chosen = materialize(best_category(distinct_phrases(search_phrases), categories, config))
    resolved = resolve_cluster(chosen, products, config, lookups)
    return lookup_cluster_keywords(resolved, clusters, config)


def recommend(
    search_phrases: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    clusters: DataFrame,
    config: RecommendConfig = RecommendConfig(),
    lookups: ProductLookups | None = None,
) -> DataFrame:
    """One recommendation row per distinct query_id."""
    resolved = resolved_phrases(search_phrases, categories, products, clusters, config, lookups)
    return recommendation_columns(seo_texts(resolved, config), config)
