"""Raw shard reading, the ordered limit and the TSV round trip."""

import os

import pytest
import zstandard

from tests.brute_ingest import decode, product
from tests.compare import normalized
from vitrina import jobs
from vitrina.operators import ingest
from vitrina.sources.raw_lines import read_raw_shards
from vitrina.sources.tsv import read_products_tsv, write_products_tsv

# Invented dump lines covering each rejection reason and the alias rules.
FIXTURE_LINES = [
    '{"nm_id":1,"subj_name":"Платья","imt_name":" Платье\\tлетнее\\n","description":"a\\r\\nb","brand_name":"X",'
    '"price_u":129950,"rating":4.5,"feedbacks":7,"colors":["красный","синий"]}',
    "{bad",
    '{"id":2,"subjectName":"Сумки","name":"Сумка \\"City\\"","brand":"Y"}',
    '{"nm_id":6,"price_u":"100"}',
    '{"nm_id":0,"id":3,"subj_name":"","subjectName":"Сумки","rating":null,"colors":"red"}',
    '{"nm_id":7,"colors":[{"name":"red"}]}',
    '{"nm_id":4,"subj_name":" ","subjectName":"Сумки"}',
    '[{"nm_id":8}]',
    "{}",
    "null",
    "",
]

EXPECTED = [
    (1, "Платья", "Платье летнее", "a  b", "X", 1299.5, 4.5, 7, "красный, синий"),
    (2, "Сумки", 'Сумка "City"', "", "Y", 0.0, 0.0, 0, ""),
    (3, "Сумки", "", "", "", 0.0, None, 0, ""),
    (4, "", "", "", "", 0.0, 0.0, 0, ""),
    (None, "", "", "", "", 0.0, 0.0, 0, ""),
]


def _write_zst(folder, name, lines):
    data = ("\n".join(lines) + "\n").encode("utf-8")
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(zstandard.ZstdCompressor().compress(data))
    return path


def test_zst_shards_read_with_positions(spark, tmp_out):
    _write_zst(tmp_out, "dump-000.jsonl.zst", FIXTURE_LINES)
    _write_zst(tmp_out, "dump-001.jsonl.zst", FIXTURE_LINES[:3])
    lines = read_raw_shards(spark, tmp_out)
    got = sorted(tuple(r) for r in lines.collect())
    want = sorted(
        [(f"file:{tmp_out}/dump-000.jsonl.zst", i + 1, line) for i, line in enumerate(FIXTURE_LINES)]
        + [(f"file:{tmp_out}/dump-001.jsonl.zst", i + 1, line) for i, line in enumerate(FIXTURE_LINES[:3])]
    )
    assert got == want


def test_files_of_one_name_are_different_shards(spark, tmp_out):
    for folder in "ab":
        os.makedirs(f"{tmp_out}/{folder}")
        with open(f"{tmp_out}/{folder}/part-0.jsonl", "w") as f:
            f.write("{}\n" * 5)
    keys = read_raw_shards(spark, [f"{tmp_out}/a", f"{tmp_out}/b"]).select("shard", "line_no").distinct().collect()
    assert sorted(k.line_no for k in keys) == sorted([*range(1, 6)] * 2)


def test_fixture_lines_ingest(spark, tmp_out):
    _write_zst(tmp_out, "dump-000.jsonl.zst", FIXTURE_LINES)
    records = ingest.ingest_records(read_raw_shards(spark, tmp_out)).orderBy("line_no")
    rows = [tuple(r)[2:] for r in records.collect()]
    assert rows == EXPECTED
    reasons = {r.line_no: r.reason for r in ingest.quarantine(read_raw_shards(spark, tmp_out)).collect()}
    assert reasons == {2: "invalid_json", 4: "bad_price", 6: "bad_colors", 8: "not_object", 10: "not_object", 11: "invalid_json"}


def test_limit_keeps_first_accepted(spark, tmp_out):
    _write_zst(tmp_out, "dump-000.jsonl.zst", FIXTURE_LINES)
    lines = read_raw_shards(spark, tmp_out)
    limited = ingest.ingest_records(ingest.limit_records(lines, 2))
    assert sorted(r.line_no for r in limited.collect()) == [1, 3]
    with pytest.raises(ValueError):
        ingest.limit_records(lines, 0)


@pytest.mark.parametrize("n", [1, 7, 500, 10**6])
def test_first_accepted_matches_rules(spark, data_root, n):
    root = f"{data_root}/sf0.01"
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{root}/product_lines.parquet").collect())
    want = []
    for shard, line_no, line in rows:
        reason, item = decode(line)
        if reason is None and len(want) < n:
            want.append(product(item) + (shard, line_no))
    got = jobs.ingest_first_accepted(spark, root, n).collect()
    assert normalized(got) == normalized(want)


def test_tsv_round_trip(spark, data_root, tmp_out):
    catalog = spark.read.parquet(f"{data_root}/odd/catalog.parquet")
    path = os.path.join(tmp_out, "products")
    write_products_tsv(catalog, path)
    write_products_tsv(catalog.limit(5), path, append=True)
    back = read_products_tsv(spark, path)
    expected = [tuple(None if v == "" else v for v in r) for r in catalog.collect()]
    first_five = [tuple(None if v == "" else v for v in r) for r in catalog.limit(5).collect()]
    assert normalized(back.collect()) == normalized(expected + first_five)
    for name in os.listdir(path):
        if name.endswith(".csv"):
            with open(os.path.join(path, name), encoding="utf-8") as f:
                assert f.readline().rstrip("\n").split("\t")[:2] == ["sku_id", "category"]


def test_ingest_reports_counts_and_limits(spark, tmp_out):
    from vitrina.plans.build import ingest_catalog

    _write_zst(tmp_out, "dump-000.jsonl.zst", FIXTURE_LINES)
    lines = read_raw_shards(spark, tmp_out)
    table, counts = ingest_catalog(lines, f"{tmp_out}/products")
    assert counts == {"lines": 11, "accepted": 5}
    assert table.count() == 5 and table.filter("category IS NULL").count() == 2
    limited, counts = ingest_catalog(lines, f"{tmp_out}/products-2", limit=2)
    assert limited.count() == 2 and counts["accepted"] == 2
