"""Physical plans stay in the JVM and never pair rows without a key."""

import pytest

from vitrina import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF", "FlatMapGroupsInPandas")

JOBS = [
    "ingest_records",
    "quarantine_rejected_lines",
    "ingest_summary",
    "dedup_products",
    "extract_keywords",
    "keyword_counts_by_category",
    "category_index",
    "stem_terms",
    "score_categories",
    "dominant_cluster",
    "match_title_cluster",
    "recommend_seo",
    "top_categories",
    "index_summary",
]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_pairing_or_python(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = jobs.dominant_cluster(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<category:string,cluster_id:int>" in plan


def test_category_index_reads_the_catalog_once(spark, sf001):
    plan = jobs.category_index(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
