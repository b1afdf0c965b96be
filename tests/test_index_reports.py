"""Reports on the index and its use agree with their reference SQL, and hold on hand-made rows."""

import statistics

import pytest

from tests.compare import assert_same_rows
from vitrina import jobs
from vitrina.operators.index_changes import index_changes
from vitrina.operators.matching_accuracy import matching_accuracy
from vitrina.operators.popular_keywords import middle_values
from vitrina.reference_sql import reference_sql

INDEX = "category string, top_keywords array<string>, total_keyword_count long, product_count long"
REPORTS = ["index_changes", "category_matching_accuracy", "search_keyword_gaps", "keywords_of_popular_products"]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    assert assert_same_rows(getattr(jobs, name)(spark, root), root, reference_sql(name)) > 0


def test_changes_of_each_kind(spark):
    old = [("a", ["x", "y"], 5, 2), ("b", ["x", None, "z", "x"], 5, 2), ("c", None, 1, 1), ("A", ["x"], 1, 1)]
    new = [("a", ["y", "x"], 5, 2), ("b", ["w", "x", "w"], 5, 3), ("d", ["q"], 1, 4), ("A", ["x"], 1, 1)]
    out = index_changes(spark.createDataFrame(new, INDEX), spark.createDataFrame(old, INDEX))
    assert {r.category: tuple(r)[1:] for r in out.collect()} == {
        "a": ("changed", [], [], 2, 2),
        "b": ("changed", ["w"], ["z"], 2, 3),
        "c": ("removed", [], [], 1, None),
        "d": ("added", ["q"], [], None, 4),
        "A": ("same", [], [], 1, 1),
    }


def test_middle_values_give_the_median(spark):
    groups = {"odd": [3, 1, 2], "even": [1, 9, 4, 2], "ties": [5, 5, 5, 7], "one": [4], "negative": [-3, -3, 2, 8, 8, 8]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    out = {r.g: r for r in middle_values(spark.createDataFrame(rows, "g string, v long"), "g", "v").collect()}
    for g, values in groups.items():
        median = statistics.median(values)
        assert (out[g]["_low"] + out[g]["_high"]) / 2 == median
        assert (out[g]["_rows"], out[g]["_above"]) == (len(values), sum(v > median for v in values))


def test_confused_categories(spark):
    index = spark.createDataFrame([("Сумки", [], 1, 10), ("Обувь", [], 1, 10)], INDEX)
    titles = [("Сумки", "сумка"), ("Сумки", "СУМКА"), ("Сумки", "обувь"), ("Шапки", "обувь"), ("Шапки", "сумка"), ("Обувь", None)]
    products = spark.createDataFrame(titles, "category string, raw_title string")
    assert sorted(tuple(r) for r in matching_accuracy(products, index).collect()) == [
        ("Сумки", 3, 2, 2 / 3, "Обувь", 1), ("Шапки", 2, 0, 0.0, "Обувь", 1),
    ]
    empty = matching_accuracy(products, index.limit(0)).collect()
    assert {(r.category, r.correct, r.confused_with, r.confused) for r in empty} == {("Сумки", 0, None, 0), ("Шапки", 0, None, 0)}
