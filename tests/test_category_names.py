import pytest

from tests.compare import assert_same_rows
from vitrina import jobs
from vitrina.operators.category_names import name_variants
from vitrina.reference_sql import reference_sql


def test_variants_share_their_stems(spark):
    names = ["Сумки женские", "женские  сумки", "женские  сумки", "Сумка женская сумка", "Платья", "", None, "Обувь"]
    rows = name_variants(spark.createDataFrame([(n,) for n in names], "category string")).collect()
    assert {r.category: (r.canonical, r.products) for r in rows} == {
        "Сумки женские": ("женские  сумки", 1),
        "женские  сумки": ("женские  сумки", 2),
        "Сумка женская сумка": ("женские  сумки", 1),
    }
    assert all(r.stems == ["женск", "сумк"] for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyword_overlap_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert assert_same_rows(jobs.category_keyword_overlap(spark, root), root, reference_sql("category_keyword_overlap")) > 0


def test_dump_names_with_variants(spark, odd):
    rows = {r.category: r for r in jobs.category_name_variants(spark, odd).collect()}
    assert all(r.canonical in rows and rows[r.canonical].stems == r.stems for r in rows.values())
