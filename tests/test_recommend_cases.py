"""Hand-derived cases for stemming, the keyword index and recommendation.

All rows are invented for the tests.
"""

import pytest
from pyspark.sql import functions as F

from vitrina.config import RecommendConfig
from vitrina.functions.text import stem
from vitrina.operators import keywords as kw
from vitrina.operators import matching
from vitrina.operators import recommend as rec
from vitrina.session import materialize

LANG = RecommendConfig().language

STEMS = [
    ("Платье", "плат"),
    ("платья", "плат"),
    ("платьями", "плать"),
    ("кроссовки", "кроссовк"),
    ("кроссовок", "кроссовок"),
    ("женское", "женск"),
    ("летнее", "летне"),
    ("стая", "ста"),
    ("моя", "моя"),
    ("платье,", "платье,"),
]


def test_stems(spark):
    df = spark.createDataFrame([(w,) for w, _ in STEMS], "w string")
    got = [r.s for r in df.select(stem("w", LANG.suffixes, LANG.min_stem).alias("s")).collect()]
    assert got == [s for _, s in STEMS]


def test_small_keyword_index(spark):
    rows = [
        (1, "A", "t1", 0, ["red", "red", "bag", "xl"]),
        (2, "A", "t2", 1, ["bag", "big"]),
        (3, "B", "t3", 1, ["xl"]),
        (4, "A", "t4", 1, []),
    ]
    df = spark.createDataFrame(rows, "sku_id long, category string, raw_title string, cluster_id int, keywords array<string>")
    clusters = {r.cluster_id: r.cluster_keywords for r in kw.cluster_keywords(df).collect()}
    assert clusters == {0: ["red", "bag"], 1: ["bag", "big"]}
    index = {r.category: (r.top_keywords, r.total_keyword_count, r.product_count) for r in kw.category_index(df).collect()}
    assert index == {"A": (["bag", "red", "big"], 5, 3)}
    from vitrina.config import IndexConfig

    two = {r.category: (r.top_keywords, r.total_keyword_count) for r in kw.category_top_keywords(df, IndexConfig(top_n=2)).collect()}
    assert two == {"A": (["bag", "red"], 4)}


CATEGORIES = [
    ("Платья", 2000, ["платье", "женское", "летнее", "платья", "длинное", "хлопок", "стиль", "образ", "ткань", "размер"]),
    ("Платья вечерние", 100, ["платье", "вечернее", "вечер"]),
    ("Сумки", 300, ["сумка", "кожа", "плечо"]),
    ("Чехлы для сумки", 50, ["чехлы", "сумки"]),
    ("Футболки", 9000, ["футболка", "хлопок"]),
]
PRODUCTS = [
    (1, "Платья", "Платье летнее", 3),
    (2, "Платья", "Сарафан женское кружево", 7),
    (3, "Платья", "Сарафан", 7),
    (4, "Сумки", "Сумка кожаная", 0),
    (5, "Футболки", "Майка", 5),
    (6, "Футболки", "Поло", 2),
    (7, "Чехлы для сумки", "Чехол", 9),
]
CLUSTERS = [(0, ["кожа", "черный", "ремень"]), (2, ["поло"]), (3, ["платье", "лето", "яркий"]), (7, ["сарафан"])]
PHRASES = [
    (1, "Платье женское летнее", "Платья", 14.5, 3),
    (2, "женское платье", "Платья", 14.5, 7),
    (3, "платья", "Платья", 14.5, 7),
    (4, "платья вечерние", "Платья вечерние", 15.1, None),
    (5, "сумка сумки", "Сумки", 25.8, 0),
    (6, "сумка сумка", "Сумки", 12.8, 0),
    (7, "для", "Футболки", 4.5, 2),
    (8, "чехлы", "Чехлы для сумки", 11.55, 9),
]


@pytest.fixture(scope="module")
def index(spark):
    categories = spark.createDataFrame(
        [(c, kws, sum(1 for _ in kws), n) for c, n, kws in CATEGORIES],
        "category string, top_keywords array<string>, total_keyword_count long, product_count long",
    )
    products = spark.createDataFrame(PRODUCTS, "sku_id long, category string, raw_title string, cluster_id int")
    clusters = spark.createDataFrame(CLUSTERS, "cluster_id int, cluster_keywords array<string>")
    phrases = spark.createDataFrame([(i, q) for i, q, *_ in PHRASES], "query_id long, query string")
    return categories, products, clusters, phrases


def test_categories_scores_and_clusters(index):
    categories, products, clusters, phrases = index
    resolved = {r.query_id: r for r in rec.resolved_phrases(phrases, categories, products, clusters).collect()}
    for qid, _, category, score, cluster in PHRASES:
        r = resolved[qid]
        assert (r.category, r.cluster_id) == (category, cluster), qid
        assert r.score == pytest.approx(score), qid


def test_texts(index):
    categories, products, clusters, phrases = index
    out = {r.query_id: r for r in rec.seo_texts(rec.resolved_phrases(phrases, categories, products, clusters)).collect()}
    q1 = out[1]
    assert q1.candidates == ["платье", "женское", "летнее", "длинное", "хлопок", "стиль", "образ", "ткань"]
    assert q1.seo_title.startswith("Женское Платье женское летнее — ") and q1.seo_title.endswith(" | Платья")
    assert len(q1.selected) == 3 == len(set(q1.selected)) and set(q1.selected) <= set(q1.candidates)
    assert q1.seo_description == (
        "Платье женское летнее из категории 'Платья'. ML-кластеризация (KMeans): кластер #3. "
        "Ключевые слова: платье, женское, летнее, платья, длинное."
    )
    q4 = out[4]
    assert q4.candidates == ["платье", "вечернее"] and q4.adjective is None
    assert q4.seo_description == (
        "Платья вечерние из категории 'Платья вечерние' (100 товаров). Характеристики: платье, вечернее, вечер."
    )
    q5 = out[5]
    assert q5.candidates == ["сумка", "кожа", "плечо", "черный", "ремень"]
    assert q5.seo_title.startswith("Черный Сумка сумки — ")
    assert out[8].seo_title == "Чехлы — чехлы сумки | Чехлы для сумки"


def test_fallback_to_largest(spark, index):
    categories, *_ = index
    two = categories.filter(F.col("category").isin("Сумки", "Чехлы для сумки"))
    phrases = spark.createDataFrame([(1, "ноутбук"), (2, None)], "query_id long, query string")
    chosen = {r.query_id: r for r in matching.best_category(matching.distinct_phrases(phrases), two).collect()}
    assert chosen[1].category == "Сумки" and chosen[1].fallback and chosen[1].score is None
    assert chosen[1].best_score == pytest.approx(-0.2)
    assert chosen[2].category == "Сумки"


def test_sampling_is_seeded_and_without_replacement(index):
    categories, products, clusters, phrases = index
    a = {r.query_id: r.selected for r in rec.seo_texts(rec.resolved_phrases(phrases, categories, products, clusters)).collect()}
    b = {r.query_id: r.selected for r in rec.seo_texts(rec.resolved_phrases(phrases.repartition(3), categories, products, clusters)).collect()}
    assert a == b
    assert all(len(v) == len(set(v)) for v in a.values())


def test_no_cartesian_product_or_python_in_plan(index):
    categories, products, clusters, phrases = index
    plan = rec.recommend(phrases, categories, products, clusters)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_title_grams_are_not_sent_to_every_task(spark, tmp_out, capsys):
    """Not even where joins are planned from file sizes alone, as in a stream, and the products' files are small."""
    rows = [("bags", f"bag model{i}", i % 3) for i in range(50)]
    spark.createDataFrame(rows, "category string, raw_title string, cluster_id int").write.parquet(f"{tmp_out}/products")
    grams = materialize(rec.title_token_grams(spark.read.parquet(f"{tmp_out}/products")))
    words = spark.createDataFrame([("bags", "model7"), ("bags", "hats")], "category string, word string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hits = rec.title_word_hits(words, grams)
        hits.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert [tuple(r) for r in hits.collect()] == [("bags", "model7", 1)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
