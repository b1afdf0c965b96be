"""Keyword extraction and the per-category and per-cluster keyword index.

Keywords of a product are the whitespace tokens of its title and
description, lower-cased, stripped of every non-letter, with empty tokens
and stop words removed; order and repeats are kept and nothing is
stemmed.  The index keeps, per group, the words of three or more
characters that occur most often (occurrences, not documents).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.config import IndexConfig
from vitrina.functions.text import NON_LETTER_OR_WHITESPACE, WHITESPACE_CLASS, normalize_token, normalized_words, split_ws

# A stop-word list is shipped to every task inside the plan; this bounds it.
MAX_STOP_WORDS = 1_000_000


def stop_word_list(stop_words: DataFrame | Iterable[str]) -> list[str]:
    """Stop words as a list, from a list or from a table with a ``word`` column."""
    if isinstance(stop_words, DataFrame):
        rows = stop_words.select("word").where(F.col("word").isNotNull()).distinct().limit(MAX_STOP_WORDS + 1).collect()
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(f"more than {MAX_STOP_WORDS} stop words")
        return sorted(r.word for r in rows)
    return sorted(set(stop_words))


def tokenize(df: DataFrame, col: str = "full_text", out: str = "tokens") -> DataFrame:
    """Split the text into maximal runs of non-whitespace, in order."""
    return df.withColumn(out, split_ws(col))


def normalize_tokens(df: DataFrame, col: str = "tokens", out: str = "normalized") -> DataFrame:
    """Lower-case each token, remove non-letters and drop tokens left empty."""
    cleaned = F.transform(F.col(col), normalize_token)
    return df.withColumn(out, F.filter(cleaned, lambda t: t != ""))


def normalize_text(df: DataFrame, col: str = "full_text", out: str = "normalized") -> DataFrame:
    """The normalized tokens straight from the text, in one pass (see :func:`normalized_words`)."""
    return df.withColumn(out, normalized_words(col))


def stop_words_remover(words: list[str], col: str = "normalized", out: str = "keywords") -> StopWordsRemover:
    """Exact, case-sensitive stop-word removal (tokens are already lower-case)."""
    return StopWordsRemover(inputCol=col, outputCol=out, stopWords=words, caseSensitive=True)


def remove_stopwords(df: DataFrame, stop_words: DataFrame | Iterable[str], col: str = "normalized", out: str = "keywords") -> DataFrame:
    """Remove every token equal to a stop word; other tokens keep order and repeats."""
    return stop_words_remover(stop_word_list(stop_words), col, out).transform(df)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def keyword_model(stop_words: DataFrame | Iterable[str]) -> PipelineModel:
    """The keyword step as a saveable pipeline with nothing to fit.

    Title and description joined by a space, lower-cased, non-letters
    removed, split on whitespace (the one-pass form of
    :func:`normalized_words`), stop words removed, and the keywords joined
    into ``text_keywords``.
    """
    normalize = SQLTransformer(
        statement=(
            "SELECT *, array_remove(split(regexp_replace(lower(concat_ws(' ', raw_title, description)), "
            f"{_sql_string(NON_LETTER_OR_WHITESPACE)}, ''), {_sql_string(WHITESPACE_CLASS + '+')}), '') "
            "AS normalized FROM __THIS__"
        )
    )
    join = SQLTransformer(
        statement="SELECT sku_id, category, raw_title, concat_ws(' ', keywords) AS text_keywords, keywords FROM __THIS__"
    )
    return PipelineModel(stages=[normalize, stop_words_remover(stop_word_list(stop_words)), join])


def extract_keywords(df: DataFrame, stop_words: DataFrame | Iterable[str] | PipelineModel) -> DataFrame:
    """Add ``keywords`` (array) and ``text_keywords`` (space-joined) to products.

    Returns ``sku_id, category, raw_title, text_keywords, keywords``.
    ``stop_words`` may also be a keyword model from :func:`keyword_model`,
    for instance one saved with the index and loaded again.
    """
    model = stop_words if isinstance(stop_words, PipelineModel) else keyword_model(stop_words)
    return model.transform(df)


def explode_keywords(df: DataFrame, key: str | list[str], min_len: int = 3) -> DataFrame:
    """One row per keyword occurrence of at least ``min_len`` characters."""
    keys = [key] if isinstance(key, str) else list(key)
    words = df.select(*keys, F.explode("keywords").alias("word"))
    return words.filter(F.length("word") >= min_len)


def keyword_counts(words: DataFrame, key: str) -> DataFrame:
    """Occurrences per group and word; partial aggregation combines map-side."""
    return words.groupBy(key, "word").agg(F.count(F.lit(1)).alias("count"))


def top_n_per_group(counts: DataFrame, key: str, n: int = 10, out: str = "words") -> DataFrame:
    """The ``n`` most frequent words per group, count descending then word ascending.

    Ties never extend the list.  The rank bound is a literal, so Spark
    plans a partial and a final ``WindowGroupLimit``: each group reaches
    its final task with at most ``n`` rows per map partition.  Returns
    ``key, out (array), kept_count``.
    """
    w = Window.partitionBy(key).orderBy(F.desc("count"), F.asc("word"))
    ranked = counts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    grouped = ranked.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_rank", "word"))).alias("_ranked"),
        F.sum("count").alias("kept_count"),
    )
    return grouped.select(key, F.transform("_ranked", lambda s: s["word"]).alias(out), "kept_count")


def keyword_counts_by(keyworded: DataFrame, key: str, config: IndexConfig = IndexConfig()) -> DataFrame:
    """Occurrences of keywords of at least ``min_word_len`` characters per group and word."""
    return keyword_counts(explode_keywords(keyworded, key, config.min_word_len), key)


def category_top_keywords(keyworded: DataFrame, config: IndexConfig = IndexConfig()) -> DataFrame:
    """``category, top_keywords, total_keyword_count`` (sum over the kept words only)."""
    top = top_n_per_group(keyword_counts_by(keyworded, "category", config), "category", config.top_n, "top_keywords")
    return top.select("category", "top_keywords", F.col("kept_count").cast("long").alias("total_keyword_count"))


def category_product_counts(products: DataFrame) -> DataFrame:
    """Products per category, including those without keywords."""
    return products.groupBy("category").agg(F.count(F.lit(1)).alias("product_count"))


def category_index(keyworded: DataFrame, config: IndexConfig = IndexConfig()) -> DataFrame:
    """The published category table; categories without a kept word are absent.

    Each product adds one NULL word to its keywords, so the count of NULL is
    the category's product count and one pass over the products gives both.
    """
    kept = F.filter("keywords", lambda w: F.length(w) >= config.min_word_len)
    words = keyworded.select("category", F.explode(F.concat(F.array(F.lit(None).cast("string")), kept)).alias("word"))
    is_word = F.col("word").isNotNull()
    order = Window.partitionBy("category").orderBy(is_word, F.desc("count"), F.asc("word"))
    ranked = keyword_counts(words, "category").withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= config.top_n + 1)
    grouped = ranked.groupBy("category").agg(
        F.array_sort(F.collect_list(F.when(is_word, F.struct("_rank", "word")))).alias("_ranked"),
        F.sum(F.when(is_word, F.col("count"))).alias("total_keyword_count"),
        F.max(F.when(~is_word, F.col("count"))).alias("product_count"),
    )
    return grouped.filter(F.size("_ranked") > 0).select(
        "category", F.col("_ranked.word").alias("top_keywords"), "total_keyword_count", "product_count"
    )


def cluster_keywords(clustered: DataFrame, config: IndexConfig = IndexConfig()) -> DataFrame:
    """The published cluster table: ``cluster_id, cluster_keywords``."""
    top = top_n_per_group(keyword_counts_by(clustered, "cluster_id", config), "cluster_id", config.top_n, "cluster_keywords")
    return top.select(F.col("cluster_id").cast("int").alias("cluster_id"), "cluster_keywords")
