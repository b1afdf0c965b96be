"""Measure category matching: does a product's title lead to the product's own category?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.config import RecommendConfig
from vitrina.operators.matching import best_category_of_texts


def matching_accuracy(products: DataFrame, categories: DataFrame, config: RecommendConfig = RecommendConfig()) -> DataFrame:
    """Per category of ``products``, how many titles are matched to it and what they are taken for instead.

    Every row with a title counts, repeated ones too, but each distinct
    title is matched once: rows are counted by category and title first,
    so a common title or a large category reaches no task row by row.
    ``confused_with`` is the wrong category chosen most often, ties to the
    lowest name, and ``confused`` its rows; NULL and 0 if there is none.
    """
    titles = products.where("raw_title is not null").groupBy("category", F.lower("raw_title").alias("text")).agg(F.count("*").alias("rows"))
    chosen = best_category_of_texts(titles.select("text"), categories, config).select("text", F.col("category").alias("chosen"))
    confusion = titles.join(chosen, "text").groupBy("category", "chosen").agg(F.sum("rows").alias("rows"))
    right = F.col("chosen").eqNullSafe(F.col("category"))
    wrong = F.struct((-F.col("rows")).alias("neg"), F.col("chosen"))
    counted = confusion.groupBy("category").agg(
        F.sum("rows").alias("products"),
        F.coalesce(F.sum(F.when(right, F.col("rows"))), F.lit(0)).alias("correct"),
        F.min(F.when(~right & F.col("chosen").isNotNull(), wrong)).alias("_wrong"),
    )
    return counted.select(
        "category",
        "products",
        "correct",
        (F.col("correct") / F.col("products")).alias("accuracy"),
        F.col("_wrong.chosen").alias("confused_with"),
        F.coalesce(-F.col("_wrong.neg"), F.lit(0)).alias("confused"),
    )
