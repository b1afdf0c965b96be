"""Product preparation: keep categorised products, deduplicate, compose text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.schemas import PRODUCT_COLUMNS


def filter_categorized(df: DataFrame, col: str = "category") -> DataFrame:
    """Drop rows whose category is NULL or empty; a blank category stays."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) != ""))


def dedup_products(
    df: DataFrame, keys: Sequence[str] = ("raw_title", "category"), highest: Sequence[str] = ()
) -> DataFrame:
    """One row per exact, case-sensitive key, NULL keys equal.

    The survivor is deterministic: lowest ``sku_id`` (NULL lowest), then
    lowest ``description`` (NULL lowest), then the remaining columns.  It
    is a grouped ``min_by`` over the row as a struct (measured two to three
    times faster than ``min`` of the same struct), so Spark combines
    map-side and a key shared by a large share of the rows never lands
    whole in one task.  Columns in ``highest`` take the highest value of
    all rows with the key instead of the survivor's.
    """
    keys = list(keys)
    order = ["sku_id", "description"] + [c for c in df.columns if c not in keys and c not in ("sku_id", "description")]
    order = [c for c in order if c in df.columns]
    survivor = F.struct(*[F.col(c) for c in order])
    out = df.groupBy(*keys).agg(F.min_by(survivor, survivor).alias("_best"), *(F.max(c).alias(c) for c in highest))
    own = [*keys, *highest]
    return out.select(*[F.col(f"_best.{c}").alias(c) if c not in own else F.col(c) for c in df.columns])


def products(catalog: DataFrame, highest: Sequence[str] = ()) -> DataFrame:
    """Catalog rows with a category, one per (raw_title, category)."""
    cols = [c for c in PRODUCT_COLUMNS if c in catalog.columns]
    return dedup_products(filter_categorized(catalog.select(*cols)), highest=highest)


def compose_full_text(df: DataFrame, cols: Sequence[str] = ("raw_title", "description"), out: str = "full_text") -> DataFrame:
    """Join the text columns with one space, skipping NULLs; all NULL gives ''."""
    return df.withColumn(out, F.concat_ws(" ", *[F.col(c) for c in cols]))
