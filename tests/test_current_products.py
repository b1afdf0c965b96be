"""The stored table of each item's newest record."""

import json

import pytest

from tests.compare import normalized
from vitrina import jobs
from vitrina.operators.ingest import ingest_records
from vitrina.plans import current
from vitrina.plans.current import merge_products, merge_shards, read_current_products


def lines_table(spark, lines):
    return spark.createDataFrame(lines, "shard string, line_no long, line string")


def newest(records):
    """Plain statement of the rule over all accepted records."""
    items, alone = {}, {}
    for r in sorted(records, key=lambda r: (r.shard.encode(), r.line_no)):
        if r.sku_id:
            items[r.sku_id] = r
        else:
            alone[r.shard, r.line_no] = r
    return normalized([*items.values(), *alone.values()])


@pytest.mark.parametrize("shards_per_batch", [1, 2, 10])
def test_batches_do_not_matter(spark, odd, tmp_out, shards_per_batch, monkeypatch):
    monkeypatch.setattr(current, "IDS_PER_BLOCK", 3_000_000)
    lines = spark.read.parquet(f"{odd}/product_lines.parquet").selectExpr(
        "concat('dump-', char(65 + line_no % 3 * 32)) as shard", "line_no", "line"
    )
    expected = newest(ingest_records(lines).collect())
    table = merge_shards(lines, tmp_out, shards_per_batch)
    assert normalized(table.collect()) == expected
    assert any(not r.sku_id for r in table.collect())
    # An old batch once more, after newer ones.
    merge_products(ingest_records(lines.where("line_no % 3 = 0")), tmp_out)
    assert normalized(read_current_products(spark, tmp_out).collect()) == expected


def test_a_record_replaces_the_earlier_one_as_a_whole(spark, tmp_out):
    full = {"nm_id": 5, "imt_name": "old", "brand": "b", "price_u": 100, "colors": ["red"]}
    lines = [("s2", 1, json.dumps({"nm_id": 5})), ("s2", 2, '{"nm_id": 5, "price_u": "bad"}'), ("s10", 9, json.dumps(full))]
    (row,) = merge_shards(lines_table(spark, lines), tmp_out, 1).collect()
    assert (row.shard, row.line_no, row.raw_title, row.brand, row.price) == ("s2", 1, "", "", 0.0)


def test_only_touched_blocks_are_rewritten(spark, tmp_out):
    merge_shards(lines_table(spark, [("a", 1, '{"nm_id": 1}'), ("a", 2, '{"nm_id": 900000}'), ("a", 3, "{}")]), tmp_out, 1)
    before = set(spark.read.parquet(tmp_out).inputFiles())
    merge_shards(lines_table(spark, [("b", 1, '{"nm_id": 900001}')]), tmp_out, 1)
    after = set(spark.read.parquet(tmp_out).inputFiles())
    assert {f.split("block=")[1].split("/")[0] for f in before ^ after} == {"9"}
    assert read_current_products(spark, tmp_out).count() == 4


def test_no_lines(spark, tmp_out):
    assert merge_shards(lines_table(spark, []), f"{tmp_out}/none", 1).count() == 0


def test_job(spark, odd, tmp_out):
    lines = spark.read.parquet(f"{odd}/product_lines.parquet")
    assert normalized(jobs.current_products(spark, odd, out=tmp_out).collect()) == newest(ingest_records(lines).collect())
