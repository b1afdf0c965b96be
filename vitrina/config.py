"""Frozen settings for index building and recommendation.

The constants here are the published defaults of the catalog keyword
workflow: 500 hash buckets, minimum document frequency 5, k-means with
k = 30, seed 42 and 10 iterations, and ten keywords per category or
cluster.  Language-specific lists (stemming suffixes, adjective endings,
templates) live in :class:`LanguageProfile`, with Russian as the default.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class IndexConfig:
    """Parameters of the keyword index build."""

    top_n: int = 10
    min_word_len: int = 3
    num_features: int = 500
    min_doc_freq: int = 5
    k: int = 30
    seed: int = 42
    max_iter: int = 10
    tol: float = 1e-4
    # k-means initialisation depends on the partition layout, so products
    # are hash-partitioned and sorted before fitting.  The partition count
    # is ``fit_partitions`` when set, else one per ``fit_rows_per_partition``
    # input rows (at least ``fit_min_partitions``): a function of the data
    # alone, so runs over the same input agree on any cluster.
    fit_partitions: int | None = None
    fit_rows_per_partition: int = 200_000
    fit_min_partitions: int = 8


@dataclass(frozen=True)
class LanguageProfile:
    """Word lists and text templates of one catalog language."""

    # Stemming suffixes, longest first; at most one is removed and at
    # least ``min_stem`` characters must remain.
    suffixes: tuple[str, ...] = (
        "ами", "ями",
        "ях", "ий", "ый", "ая", "ое", "ые", "ие", "ей", "ой", "ом", "ем",
        "ую", "юю", "ов", "ев", "ах", "ья", "ье", "ьи",
        "а", "я", "ы", "и", "у", "ю", "о", "е", "ь",
    )
    min_stem: int = 3
    # Endings that mark a keyword as an adjective for the title.
    adjective_endings: tuple[str, ...] = ("ый", "ий", "ая", "ое", "ые", "ие")
    # Title and description templates; the dash is U+2014.
    title_dash: str = " — "
    title_bar: str = " | "
    desc_category: str = " из категории '"
    desc_cluster: str = "'. ML-кластеризация (KMeans): кластер #"
    desc_cluster_words: str = ". Ключевые слова: "
    desc_count_open: str = "' ("
    desc_count_close: str = " товаров). Характеристики: "
    desc_end: str = "."


RUSSIAN = LanguageProfile()


@dataclass(frozen=True)
class RecommendConfig:
    """Parameters of phrase-to-category scoring and SEO text generation."""

    first_word_weight: int = 10
    pair_weight: int = 3
    # product_count / per_products, capped at prior_cap, is added to every
    # category; half a point per category word is subtracted.
    per_products: int = 1000
    prior_cap: int = 5
    word_penalty_milli: int = 500
    title_word_min_len: int = 4
    candidates: int = 8
    selected: int = 3
    seed: int = 42
    desc_all_keywords: int = 5
    desc_top_keywords: int = 4
    output_keywords: int = 5
    language: LanguageProfile = field(default_factory=LanguageProfile)
    # Upper bound on rows of a lookup table (category index, cluster
    # keywords) that is broadcast to every task; larger ones are joined
    # by shuffle instead.
    broadcast_rows: int = 200_000
