"""Find categories that are one category under several names.

Two signs are read: names made of the same stems, which would split one
category of a dump into several index rows, and index rows that share most
of their top keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.config import RecommendConfig
from vitrina.functions.text import split_ws, stem


def name_variants(products: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """``category, canonical, stems, products`` of names whose set of stems another name has too.

    Case, word order, repeated words, spacing and removable endings make no
    difference.  ``canonical`` is the variant with most products, ties to
    the lowest name.  Names are compared by grouping on their stems, never
    in pairs.  NULL and empty categories are ignored.
    """
    names = products.filter(F.col("category") != "").groupBy("category").agg(F.count(F.lit(1)).alias("products"))
    language = config.language
    stems = F.transform(split_ws(F.lower("category")), lambda w: stem(w, language.suffixes, language.min_stem))
    same = Window.partitionBy("stems")
    ranked = names.withColumn("stems", F.array_sort(F.array_distinct(stems))).select(
        "category",
        F.first("category").over(same.orderBy(F.desc("products"), "category")).alias("canonical"),
        "stems",
        "products",
        F.count(F.lit(1)).over(same).alias("_variants"),
    )
    return ranked.filter(F.col("_variants") > 1).drop("_variants")


def keyword_overlap(categories: DataFrame) -> DataFrame:
    """Pairs of categories with a common top keyword, the keywords they share and how large a part those are.

    ``categories`` is the published index, whose lists hold at most ten
    keywords.  Returns ``category_a`` (the lower name), ``category_b``,
    ``shared`` in the order of ``category_a``'s list, ``shared_count`` and
    ``overlap`` (shared keywords over all keywords of both).  Repeated
    keywords count once; NULL keywords and categories are ignored.
    """
    placed = categories.select("category", F.posexplode("top_keywords").alias("at", "word")).dropna()
    words = placed.groupBy("category", "word").agg(F.min("at").alias("at"))
    sized = words.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("category")))
    a, b = (sized.select("word", *(F.col(c).alias(f"{c}_{side}") for c in ("category", "at", "size"))) for side in "ab")
    pairs = a.join(b, "word").filter(F.col("category_a") < F.col("category_b")).groupBy("category_a", "category_b").agg(
        F.array_sort(F.collect_list(F.struct("at_a", "word"))).alias("_shared"),
        F.count(F.lit(1)).alias("shared_count"),
        F.first(F.col("size_a") + F.col("size_b")).alias("_sizes"),
    )
    overlap = F.col("shared_count") / (F.col("_sizes") - F.col("shared_count"))
    return pairs.select("category_a", "category_b", F.col("_shared.word").alias("shared"), "shared_count", overlap.alias("overlap"))
