"""Find the keywords that go with much-reviewed products in each category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.config import IndexConfig, RecommendConfig
from vitrina.operators import keywords as kw
from vitrina.operators.matching import bounded_broadcast
from vitrina.operators.prepare import compose_full_text, products
from vitrina.session import materialize


def _above_middle(value: Column) -> Column:
    """Whether ``value`` exceeds the median of a group that holds it.

    The median is the mean of the middle values ``_low`` and ``_high``, and
    the group has no value between them.
    """
    return (value > F.col("_low")) & (value >= F.col("_high"))


def middle_values(values: DataFrame, group: str, value: str) -> DataFrame:
    """``group``, its middle values ``_low`` and ``_high``, its ``_rows`` and those ``_above`` the median.

    Equal values are counted first, with a map-side combine, so a group
    reaches its task as one row per distinct value.  For an odd number of
    rows both middle values are the same.
    """
    counts = values.groupBy(group, value).agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(group)
    counts = counts.withColumns({"_upto": F.sum("_n").over(whole.orderBy(value)), "_rows": F.sum("_n").over(whole)})
    middle = {
        "_low": F.min(F.when(F.col("_upto") * 2 >= F.col("_rows"), F.col(value))).over(whole),
        "_high": F.min(F.when(F.col("_upto") * 2 > F.col("_rows"), F.col(value))).over(whole),
    }
    return counts.withColumns(middle).groupBy(group, "_low", "_high", "_rows").agg(
        F.coalesce(F.sum(F.when(_above_middle(F.col(value)), F.col("_n"))), F.lit(0)).alias("_above")
    )


def popular_keywords(catalog: DataFrame, stop_words: DataFrame, config: IndexConfig = IndexConfig()) -> DataFrame:
    """Per category and keyword, the products that have it and how many of them are popular.

    A product's review count is the highest among the catalog rows with its
    title and category; products without one are left out.  It is popular
    if that exceeds the median of its category.  ``lift`` compares the
    popular share among the keyword's products with that of the category,
    NULL if the category has no popular product.
    """
    reviewed = products(catalog, highest=("feedbacks",)).where("feedbacks is not null")
    middles = materialize(middle_values(reviewed.select("category", "feedbacks"), "category", "feedbacks"))
    keyworded = kw.remove_stopwords(kw.normalize_text(compose_full_text(reviewed)), stop_words)
    marked = keyworded.join(bounded_broadcast(middles, RecommendConfig().broadcast_rows), "category").select(
        "category", _above_middle(F.col("feedbacks")).alias("_popular"), F.array_distinct("keywords").alias("keywords")
    )
    counted = kw.explode_keywords(marked, ["category", "_popular"], config.min_word_len).groupBy("category", "word").agg(
        F.count("*").alias("products"), F.count_if("_popular").alias("popular")
    )
    share = F.col("popular") / F.col("products")
    return counted.join(bounded_broadcast(middles, RecommendConfig().broadcast_rows), "category").select(
        "category", "word", "products", "popular", share.alias("popular_share"),
        F.when(F.col("_above") > 0, share / (F.col("_above") / F.col("_rows"))).alias("lift"),
    )
