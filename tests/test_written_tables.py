"""Tables that jobs write, and values that must survive on the way."""

import json

import pytest

from vitrina import jobs
from vitrina.operators import ingest
from vitrina.plans import catalog_seo
from vitrina.plans.build import build_category_index, build_index
from vitrina.schemas import PRODUCTS
from vitrina.sources.index_store import index_complete, read_index, set_complete, write_index
from vitrina.sources.tsv import read_products_tsv, write_products_tsv


def ingested(spark, lines):
    table = spark.createDataFrame([("s", i, x) for i, x in enumerate(lines)], "shard string, line_no long, line string")
    return {r.line_no: r for r in ingest.ingest_records(table).collect()}


def test_repeated_keys_in_nested_values_are_judged_by_the_last(spark):
    out = ingested(spark, [
        '{"nm_id":1,"colors":[{"a":1,"a":2}]}',
        '{"nm_id":2,"price_u":{"a":1,"a":2}}',
        '{"nm_id":3,"imt_name":{"a":1,"a":2},"name":"second"}',
    ])
    assert out.keys() == {2} and out[2].raw_title == '{"a":2}'


def test_only_usual_spellings_of_infinity_are_numbers(spark):
    numbers = ["+Infinity", "INF", "-INF", "+INF", "Infinity", "-Infinity", "NaN"]
    texts = ['{"nm_id":7,"name":"\\" : +Infinity, INF"}']
    out = ingested(spark, [f'{{"nm_id":{i},"x":[{x}]}}' for i, x in enumerate(numbers)] + texts)
    assert out.keys() == {4, 5, 6, 7}


@pytest.mark.parametrize("text, value", [("12d", None), ("5f", None), ("0x1p3", None), (" 7 ", 7), ("4.5", 4.5), ("1e1", 10), ("", None)])
def test_only_decimal_texts_are_numbers(spark, text, value):
    out = ingested(spark, [json.dumps({"nm_id": text, "rating": text, "feedbacks": text})])[0]
    assert out.rating == value
    assert out.sku_id == out.feedbacks == (None if value is None else int(value))


def test_text_export_is_lossless(spark, tmp_out):
    rows = [(1, " ", "  two  ", 'a "quoted" word', "tab\there", 1.5, None, 3, "line\nbreak\r\nend"), (2, None, "x", None, None, 0.0, 4.0, 0, "y ")]
    write_products_tsv(spark.createDataFrame(rows, PRODUCTS), tmp_out)
    assert sorted(map(tuple, read_products_tsv(spark, tmp_out).collect())) == rows


def test_jobs_write_the_tables_they_return(spark, odd, tmp_out):
    for name in ("ingest_catalog", "quarantine_rejected_lines", "recommend_seo", "cluster_top_keywords", "fit_product_clusters"):
        returned = getattr(jobs, name)(spark, odd, out=f"{tmp_out}/{name}").count()
        assert returned == spark.read.parquet(f"{tmp_out}/{name}").count() > 0


def test_only_a_complete_index_is_kept(spark, odd, tmp_out, monkeypatch):
    catalog, stop_words = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("catalog", "stop_words"))
    phrases, lines = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("search_phrases", "product_lines"))
    build_category_index(catalog, stop_words, tmp_out)
    assert not index_complete(spark, tmp_out)
    report, _ = catalog_seo.run_catalog_seo(lines, stop_words, phrases, tmp_out, keep_index=True)
    assert report.rebuilt and report.products > 0 and index_complete(spark, tmp_out)
    with monkeypatch.context() as patched:
        patched.setattr(catalog_seo, "ingest_products", None)  # a kept index needs no ingest
        report, recommended = catalog_seo.run_catalog_seo(lines, stop_words, phrases, tmp_out, keep_index=True)
    assert not report.rebuilt and recommended.count() > 0
    set_complete(spark, tmp_out, False)  # as an interrupted write leaves it
    assert build_index(catalog, stop_words, tmp_out, overwrite=False).rebuilt


def test_empty_texts_are_stored_as_empty(spark, odd, tmp_out):
    jobs.ingest_catalog(spark, odd, out=tmp_out)
    assert spark.read.parquet(tmp_out).where("description is null or category is null or brand is null").isEmpty()


def test_an_index_without_a_status_table_is_kept(spark, odd, tmp_out):
    index = read_index(spark, odd)
    for name, table in index.tables().items():
        table.limit(3).write.parquet(f"{tmp_out}/{name}.parquet")
    assert not write_index(index, tmp_out, overwrite=False)
    catalog, stop_words = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("catalog", "stop_words"))
    report = build_index(catalog, stop_words, tmp_out, overwrite=False)
    assert not report.rebuilt and report.products == report.categories == 3
