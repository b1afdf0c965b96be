"""Properties: layout independence, idempotent dedup, the stemming rule."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import normalized
from vitrina.config import RecommendConfig
from vitrina.functions.text import stem
from vitrina.operators import keywords as kw
from vitrina.operators import prepare

LANG = RecommendConfig().language


def stem_rule(word: str) -> str:
    """The suffix rule as stated: lower-case, drop the first listed suffix leaving three letters."""
    w = word.lower()
    for suffix in LANG.suffixes:
        if len(w) >= len(suffix) + LANG.min_stem and w.endswith(suffix):
            return w[: -len(suffix)]
    return w


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="абвгдеёжзийклмнопрстуфхцчшщъыьэюяАБВЯ,.-", min_size=0, max_size=9), min_size=1, max_size=30))
def test_stem_regex_follows_rule(spark, words):
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
    got = {r.i: r.s for r in df.select("i", stem("w", LANG.suffixes, LANG.min_stem).alias("s")).collect()}
    assert got == {i: stem_rule(w) for i, w in enumerate(words)}


def test_dedup_is_idempotent(spark, data_root):
    catalog = spark.read.parquet(f"{data_root}/odd/catalog.parquet")
    once = prepare.products(catalog)
    assert normalized(prepare.products(once).collect()) == normalized(once.collect())


def test_category_index_ignores_layout(spark, data_root):
    root = f"{data_root}/odd"
    catalog = spark.read.parquet(f"{root}/catalog.parquet")
    stop = spark.read.parquet(f"{root}/stop_words.parquet")
    base = kw.category_index(kw.extract_keywords(prepare.products(catalog), stop))
    shuffled = catalog.repartition(7).sortWithinPartitions(F.rand(3))
    other = kw.category_index(kw.extract_keywords(prepare.products(shuffled), stop))
    assert normalized(base.collect()) == normalized(other.collect())
