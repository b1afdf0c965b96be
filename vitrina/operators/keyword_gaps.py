"""Find words that buyers search for in a category but its product texts lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.config import IndexConfig, RecommendConfig
from vitrina.functions.text import split_ws, stem
from vitrina.operators import keywords as kw
from vitrina.operators.matching import best_category_of_texts


def keyword_gaps(
    search_phrases: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    stop_words: DataFrame,
    config: RecommendConfig = RecommendConfig(),
    min_word_len: int = IndexConfig().min_word_len,
) -> DataFrame:
    """Per category and searched stem, the phrases that have it and the products that do.

    A phrase counts for the category that matching chooses for it, if it
    shares a stem with that category's name; resent phrases count once.
    ``product_share`` is the part of the category's ``products`` with the
    stem, NULL if the category has none; ``missing`` says that no product
    has it.  A stem counts once per phrase and once per product.
    """
    language, stop_list = config.language, kw.stop_word_list(stop_words)

    def stems(words: Column) -> Column:
        return F.transform(words, lambda w: stem(w, language.suffixes, language.min_stem))

    def keyword_stems(texts: DataFrame, text: Column) -> DataFrame:
        keyworded = kw.remove_stopwords(kw.normalize_text(texts.withColumn("full_text", text)), stop_list)
        long_enough = F.filter("keywords", lambda w: F.length(w) >= min_word_len)
        return keyworded.withColumn("stem", F.explode(F.array_distinct(stems(long_enough))))

    # Equal phrases are matched once and counted together.
    phrases = search_phrases.select("query_id", "query").dropDuplicates(["query_id"])
    texts = phrases.where("query is not null").groupBy(F.lower("query").alias("text")).agg(F.count("*").alias("phrases"))
    chosen = best_category_of_texts(texts, categories, config)
    named = chosen.where(F.arrays_overlap(stems(F.col("words")), stems(split_ws(F.lower("category")))))
    searched = keyword_stems(named, F.col("text")).groupBy("category", "stem").agg(F.sum("phrases").alias("phrases"))

    held = keyword_stems(products, F.concat_ws(" ", "raw_title", "description")).groupBy("category", "stem").agg(F.count("*").alias("_held"))
    sizes = kw.category_product_counts(products)
    found = F.coalesce("_held", F.lit(0))
    return searched.join(held, ["category", "stem"], "left").join(sizes, "category", "left").select(
        "category", "stem", "phrases", found.alias("products"), (found / F.col("product_count")).alias("product_share"), (found == 0).alias("missing")
    )
