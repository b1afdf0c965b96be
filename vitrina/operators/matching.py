"""Matching search phrases to categories by stemmed words.

For a phrase with the set Q of lower-cased whitespace-split words and a
category whose lower-cased name splits into the list C::

    score = 10 * #{q in Q : stem(q) = stem(C[0])}
          +  3 * #{(q, c) : stem(q) = stem(c)}
          + min(product_count / 1000, 5) - 0.5 * |C|

The highest score wins if it is above 0, otherwise the category with the
most products; ties go to the lowest category name.  Scores are computed
in integer thousandths so that ties are exact.

The queries x categories product is never formed.  Only (phrase,
category) pairs that share a stem are scored, through an equi-join on the
stem, and each phrase gets one extra candidate: the category with the
best prior (the last two terms).  An unmatched category scores only its
prior, which cannot beat that candidate, so the winner is unchanged.  The
best prior and the fallback category are scalar subqueries: Spark
computes each once and ships the single value to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.config import RecommendConfig
from vitrina.functions.text import split_ws, stem
from vitrina.session import materialize, row_count_at_most


def distinct_phrases(search_phrases: DataFrame, checkpoint: bool = True) -> DataFrame:
    """One row per query_id (resent copies are identical); adds ``words``.

    ``words`` is the lower-cased phrase split on whitespace, punctuation
    kept; a NULL phrase counts as ''.  Every later step reads the phrases
    more than once (scores, the best-prior candidate, the final join), and
    each read would repeat the deduplication shuffle with its own column
    pruning; so the result is checkpointed once to the shared checkpoint
    folder.
    """
    phrases = search_phrases.select("query_id", "query").dropDuplicates(["query_id"])
    phrases = phrases.withColumn("words", split_ws(F.lower(F.coalesce(F.col("query"), F.lit("")))))
    return materialize(phrases) if checkpoint else phrases


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counting stops after ``max_rows + 1`` rows.  A larger table is left to
    a shuffle join.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def _stem(c: Column | str, config: RecommendConfig) -> Column:
    lang = config.language
    return stem(c, lang.suffixes, lang.min_stem)


def stem_terms(phrases: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """``query_id, pos, word, stem``: every word of every phrase, 1-based, repeats kept."""
    exploded = phrases.select("query_id", F.posexplode("words").alias("pos", "word"))
    return exploded.select(
        "query_id", (F.col("pos") + 1).cast("int").alias("pos"), "word", _stem("word", config).alias("stem")
    )


def category_terms(categories: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """Categories with their name words and prior in thousandths.

    Returns ``category, product_count, top_keywords, name_words, prior_milli``.
    """
    words = split_ws(F.lower(F.col("category")))
    prior = F.least(
        (F.col("product_count") * 1000) / F.lit(config.per_products),
        F.lit(config.prior_cap * 1000),
    ) - F.lit(config.word_penalty_milli) * F.size("name_words")
    return categories.select("category", "product_count", "top_keywords", words.alias("name_words")).withColumn(
        "prior_milli", F.floor(prior).cast("long")
    )


def category_stems(categories: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """``category, pos, word, stem, first``: each word of each category name."""
    exploded = categories.select(
        "category", F.posexplode(split_ws(F.lower(F.col("category")))).alias("pos", "word")
    )
    return exploded.select(
        "category",
        (F.col("pos") + 1).cast("int").alias("pos"),
        "word",
        _stem("word", config).alias("stem"),
        (F.col("pos") == 0).alias("first"),
    )


def _lookup(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def _pair_scores(phrases: DataFrame, categories: DataFrame, config: RecommendConfig, small: bool | None = None) -> DataFrame:
    """``query_id, category, score_milli`` for pairs sharing at least one stem.

    ``small`` says whether the category table may be broadcast; it is
    checked once here when not given.  The stem table has one row per
    category-name word, a few per category.
    """
    if small is None:
        small = row_count_at_most(categories, config.broadcast_rows)
    query_stems = phrases.select("query_id", F.explode(F.array_distinct("words")).alias("word")).select(
        "query_id", _stem("word", config).alias("stem")
    )
    terms = category_terms(categories, config)
    name_stems = _lookup(category_stems(categories, config).select("category", "first", "stem"), small)
    hits = query_stems.join(name_stems, "stem").groupBy("query_id", "category").agg(
        F.sum(F.col("first").cast("long")).alias("first_hits"),
        F.count(F.lit(1)).alias("pair_hits"),
    )
    priors = _lookup(terms.select("category", "prior_milli"), small)
    score = (
        F.col("first_hits") * (config.first_word_weight * 1000)
        + F.col("pair_hits") * (config.pair_weight * 1000)
        + F.col("prior_milli")
    )
    return hits.join(priors, "category").select("query_id", "category", score.alias("score_milli"))


def score_categories(phrases: DataFrame, categories: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """``query_id, category, score``: every category sharing a stem with a phrase."""
    scores = _pair_scores(phrases, categories, config)
    return scores.select("query_id", "category", (F.col("score_milli") / 1000.0).alias("score"))


def best_category(phrases: DataFrame, categories: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """Choose one category per phrase.

    Returns the phrase columns plus ``category, product_count,
    top_keywords, best_score, score, fallback``: ``best_score`` is the
    highest score over all categories, ``score`` the winning score (NULL on
    fallback) and ``fallback`` whether no score was above 0.  An empty
    category table gives NULL categories.
    """
    small = row_count_at_most(categories, config.broadcast_rows)
    terms = category_terms(categories, config)
    scores = _pair_scores(phrases, categories, config, small)
    # Candidates ordered by negated score then name, so min() picks the
    # winner: every scored pair, plus the best-prior category for every
    # phrase (NULL when there are no categories at all).
    best_prior = terms.select(
        F.min(F.struct((-F.col("prior_milli")).alias("neg"), F.col("category"))).alias("b")
    ).scalar()
    largest = terms.select(
        F.min(F.struct((-F.col("product_count")).alias("neg"), F.col("category"))).alias("b")
    ).scalar()
    matched = scores.select("query_id", F.struct((-F.col("score_milli")).alias("neg"), F.col("category")).alias("_cand"))
    prior = phrases.select("query_id", best_prior.alias("_cand"))
    top = matched.unionByName(prior).groupBy("query_id").agg(F.min("_cand").alias("_top"))
    best_milli = -F.col("_top.neg")
    fallback = F.coalesce(best_milli <= 0, F.lit(True))
    chosen = phrases.join(top, "query_id", "left").select(
        *phrases.columns,
        F.when(fallback, largest["category"]).otherwise(F.col("_top.category")).alias("category"),
        (best_milli / 1000.0).alias("best_score"),
        F.when(fallback, F.lit(None)).otherwise(best_milli / 1000.0).cast("double").alias("score"),
        fallback.alias("fallback"),
    )
    attrs = _lookup(terms.select("category", "product_count", "top_keywords"), small)
    return chosen.join(attrs, "category", "left").select(
        *phrases.columns, "category", "product_count", "top_keywords", "best_score", "score", "fallback"
    )


def best_category_of_texts(texts: DataFrame, categories: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """:func:`best_category` for lower-cased texts without ids, each distinct ``text`` matched once.

    Returns the columns of ``texts`` with ``words`` and ``category``.  Rows
    that differ in other columns must not share a text.
    """
    distinct = texts.dropDuplicates(["text"]).withColumns({"query_id": F.col("text"), "words": split_ws("text")})
    chosen = best_category(materialize(distinct), categories, config)
    return chosen.select(*texts.columns, "words", "category")


def fallback_phrases(chosen: DataFrame) -> DataFrame:
    """``query_id, query, best_score`` of phrases whose best score is 0 or less."""
    return chosen.filter(F.col("fallback")).select("query_id", "query", "best_score")
