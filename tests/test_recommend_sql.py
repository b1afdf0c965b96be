"""Phrase matching and recommendation jobs agree with their reference SQL.

The SQL scores every phrase against every category, so agreement also
shows that the stem-pruned scoring loses no winner.
"""

import pytest

from tests.compare import assert_same_rows
from vitrina import jobs
from vitrina.reference_sql import reference_sql

JOBS = [
    "stem_terms",
    "category_stems",
    "score_categories",
    "best_category",
    "fallback_phrases",
    "match_title_cluster",
    "dominant_cluster",
    "resolve_cluster",
    "lookup_cluster_keywords",
    "merge_keywords",
    "candidate_keywords",
    "lead_adjective",
    "base_phrase",
    "seo_description",
    "top_categories",
    "index_summary",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    rows = assert_same_rows(getattr(jobs, name)(spark, root), root, reference_sql(name))
    # A large one-word category has a positive prior for every phrase, so
    # these tables may have no fallback at all.
    assert rows > 0 or name == "fallback_phrases"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phrase_routing_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    df = jobs.phrase_routing_by_category(spark, root)
    assert assert_same_rows(df, root, reference_sql("phrase_routing_by_category")) > 0
