"""Ingest agrees with a record-at-a-time statement of its rules."""

import collections

import pytest

from tests.brute_ingest import decode, product
from tests.compare import normalized
from vitrina import jobs


def _lines(spark, root):
    return [tuple(r) for r in spark.read.parquet(f"{root}/product_lines.parquet").collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_records_match_rules(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want = []
    for shard, line_no, line in _lines(spark, root):
        reason, item = decode(line)
        if reason is None:
            want.append((shard, line_no) + product(item))
    got = jobs.ingest_records(spark, root).collect()
    assert normalized(got) == normalized(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_reasons_match_rules(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want = []
    for shard, line_no, line in _lines(spark, root):
        reason, _ = decode(line)
        if reason is not None:
            want.append((shard, line_no, line, reason))
    got = jobs.quarantine_rejected_lines(spark, root).collect()
    assert normalized(got) == normalized(want)
    assert collections.Counter(r[3] for r in want).keys() >= {"invalid_json", "not_object"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejections_by_reason_match_rules(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want = collections.Counter()
    for shard, _, line in _lines(spark, root):
        reason, _ = decode(line)
        if reason is not None:
            want[(shard, reason)] += 1
    got = {(r.shard, r.reason): r.lines for r in jobs.rejections_by_reason(spark, root).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_summary_matches_rules(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want = {}
    for shard, _, line in _lines(spark, root):
        reason, item = decode(line)
        lines, accepted, items = want.get(shard, (0, 0, set()))
        if reason is None:
            accepted += 1
            sku = product(item)[0]
            if sku is not None:
                items.add(sku)
        want[shard] = (lines + 1, accepted, items)
    got = {r.shard: (r.lines, r.accepted, r.rejected, r.items) for r in jobs.ingest_summary(spark, root).collect()}
    assert got == {s: (n, a, n - a, len(i)) for s, (n, a, i) in want.items()}


def test_build_summary_counts(spark, data_root):
    root = f"{data_root}/sf0.01"
    accepted = [product(item) for _, _, line in _lines(spark, root) for reason, item in [decode(line)] if reason is None]
    keys = {(None if p[2] == "" else p[2], p[1]) for p in accepted if p[1] != ""}
    row = jobs.build_summary(spark, root).first()
    assert row.accepted == len(accepted)
    assert row.products == len(keys)
    assert row.categories == jobs.dump_category_index(spark, root).count()
    assert 2 <= row.clusters <= 30
