"""Publishing, loading and rebuilding the index; end-to-end runs."""

import pytest
from pyspark.sql import functions as F

from tests.brute_ingest import decode, product
from tests.compare import assert_same_rows, normalized
from vitrina import jobs
from vitrina.plans.build import build_index
from vitrina.reference_sql import reference_sql
from vitrina.sources.index_store import Index, MissingIndexError, load_status, read_index, write_index


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_publish_round_trip_and_keep(spark, data_root, tmp_out):
    given = read_index(spark, f"{data_root}/odd")
    target = f"{tmp_out}/index"
    assert write_index(given, target)
    back = read_index(spark, target)
    for name, df in given.tables().items():
        assert _rows(back.tables()[name]) == _rows(df)
    smaller = Index(given.categories.limit(3), given.clusters, given.products)
    assert not write_index(smaller, target, overwrite=False)
    assert read_index(spark, target).categories.count() == given.categories.count()
    assert write_index(smaller, target, overwrite=True)
    assert read_index(spark, target).categories.count() == 3


def test_missing_tables(spark, data_root, tmp_out):
    given = read_index(spark, f"{data_root}/sf0.01")
    only_categories = f"{tmp_out}/partial"
    given.categories.write.parquet(f"{only_categories}/category_words.parquet")
    status = {r.table_name: (r.present, r.rows) for r in load_status(spark, only_categories).collect()}
    assert status == {
        "category_words": (True, given.categories.count()),
        "cluster_words": (False, 0),
        "sku_clusters": (False, 0),
    }
    with pytest.raises(MissingIndexError):
        read_index(spark, f"{tmp_out}/nothing-here")


def test_recommend_without_products_or_clusters(spark, data_root):
    rows = jobs.recommend_category_only(spark, f"{data_root}/sf0.01").collect()
    assert rows
    for r in rows:
        assert "товаров). Характеристики: " in r.seo_description
        assert r.seo_title.endswith(" | " + r.category)


def test_build_index_publishes_and_keeps(spark, data_root, tmp_out):
    root = f"{data_root}/sf0.01"
    catalog = spark.read.parquet(f"{root}/catalog.parquet")
    stop = spark.read.parquet(f"{root}/stop_words.parquet")
    report = build_index(catalog, stop, f"{tmp_out}/idx")
    assert report.rebuilt and report.clusters == 30 and report.products == 782
    assert_same_rows(report.index.categories, root, reference_sql("build_category_index"))
    assert report.index.clusters.count() == report.index.products.select("cluster_id").distinct().count()
    kept = build_index(catalog.limit(10), stop, f"{tmp_out}/idx", overwrite=False)
    assert not kept.rebuilt and kept.categories == report.categories


def test_dump_category_index_matches_rules(spark, data_root):
    root = f"{data_root}/sf0.01"
    products = []
    for _, _, line in spark.read.parquet(f"{root}/product_lines.parquet").collect():
        reason, item = decode(line)
        if reason is None:
            products.append(tuple(None if v == "" else v for v in product(item)))
    schema = spark.read.parquet(f"{root}/catalog.parquet").schema
    catalog = spark.createDataFrame(products, schema)
    from vitrina.operators import keywords as kw
    from vitrina.operators import prepare

    want = kw.category_index(kw.extract_keywords(prepare.products(catalog), spark.read.parquet(f"{root}/stop_words.parquet")))
    assert _rows(jobs.dump_category_index(spark, root)) == _rows(want)


def test_ingest_append_equals_ingest(spark, data_root):
    root = f"{data_root}/odd"
    appended = jobs.ingest_append(spark, root)
    full = jobs.ingest_records(spark, root)
    assert _rows(appended) == _rows(full.select(*appended.columns))


def test_end_to_end_category_columns_are_fixed(spark, data_root):
    root = f"{data_root}/sf0.01"
    recs = jobs.index_and_recommend(spark, root)
    chosen = jobs.phrase_categories_from_catalog(spark, root)
    got = recs.select("query_id", "category", "product_count")
    assert _rows(got) == _rows(chosen.select("query_id", "category", "product_count"))
    assert recs.select("query_id").distinct().count() == recs.count()
    assert recs.filter(F.col("seo_title").isNull() | F.col("seo_description").isNull()).count() == 0


def test_saved_models_reload_and_agree(spark, data_root, tmp_out):
    from pyspark.ml import PipelineModel

    from vitrina.operators import clustering as cl
    from vitrina.operators import keywords as kw
    from vitrina.operators import prepare
    from vitrina.plans.build import keyword_model_path, model_path

    root = f"{data_root}/odd"
    catalog = spark.read.parquet(f"{root}/catalog.parquet")
    stop = spark.read.parquet(f"{root}/stop_words.parquet")
    report = build_index(catalog, stop, f"{tmp_out}/idx")
    products = prepare.products(catalog)
    keywords = kw.extract_keywords(products, PipelineModel.load(keyword_model_path(f"{tmp_out}/idx")))
    assert _rows(keywords) == _rows(kw.extract_keywords(products, stop))
    labelled = cl.apply_model(PipelineModel.load(model_path(f"{tmp_out}/idx")), keywords)
    got = labelled.select("sku_id", "category", "raw_title", "cluster_id")
    assert _rows(got) == _rows(report.index.products)
