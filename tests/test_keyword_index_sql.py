"""The product and keyword jobs agree with their reference SQL."""

import pytest

from tests.compare import assert_same_rows
from vitrina import jobs
from vitrina.reference_sql import reference_sql

JOBS = [
    "filter_categorized",
    "dedup_products",
    "compose_full_text",
    "tokenize_text",
    "normalize_tokens",
    "remove_stop_words",
    "extract_keywords",
    "explode_keywords",
    "keyword_counts_by_category",
    "category_top_keywords",
    "category_product_counts",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    n = assert_same_rows(getattr(jobs, name)(spark, root), root, reference_sql(name))
    assert n > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_index_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert assert_same_rows(jobs.category_index(spark, root), root, reference_sql("build_category_index")) > 0
