"""Compare a fresh category index with the published one before it replaces it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARED = ("top_keywords", "total_keyword_count", "product_count")


def _words(side: str) -> Column:
    return F.coalesce(F.array_compact(F.col(f"{side}.top_keywords")), F.array().cast("array<string>"))


def index_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """What the ``new`` category index changes in the ``old`` one, a row for every category of either.

    ``status`` is ``added``, ``removed``, ``changed`` or ``same``; keywords in
    another order count as a change.  ``keywords_in`` and ``keywords_out``
    hold each word once, in the order of the list that has it, without
    NULLs; a missing category has no keywords.  Category names are compared
    exactly and must be unique in each index.
    """
    joined = new.alias("new").join(old.alias("old"), F.col("new.category") == F.col("old.category"), "full_outer")
    equal = F.lit(True)
    for name in COMPARED:
        equal = equal & F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
    status = (
        F.when(F.col("old.category").isNull(), "added")
        .when(F.col("new.category").isNull(), "removed")
        .when(equal, "same")
        .otherwise("changed")
    )
    return joined.select(
        F.coalesce("new.category", "old.category").alias("category"),
        status.alias("status"),
        F.array_except(_words("new"), _words("old")).alias("keywords_in"),
        F.array_except(_words("old"), _words("new")).alias("keywords_out"),
        F.col("old.product_count").alias("old_product_count"),
        F.col("new.product_count").alias("new_product_count"),
    )
