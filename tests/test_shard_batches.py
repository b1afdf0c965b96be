"""Dumps with many shards are taken in a fixed number of batches."""

import pytest

from vitrina.plans.batches import BATCHES, shard_batches


def lines_table(spark, shards):
    return spark.createDataFrame([(s, 1, "{}") for s in shards], "shard string, line_no long, line string")


def names(batches):
    return [sorted(r.shard for r in b.collect()) for b in batches]


def test_many_shards_do_not_make_many_batches(spark):
    shards = [f"dump-{i:03}" for i in range(100)]
    found = names(shard_batches(lines_table(spark, reversed(shards))))
    assert len(found) <= BATCHES and sum(found, []) == shards


def test_few_shards_come_one_by_one(spark):
    assert names(shard_batches(lines_table(spark, ["b", "a", "c"]))) == [["a"], ["b"], ["c"]]


def test_a_null_name_does_not_hide_its_batch(spark):
    assert sum(names(shard_batches(lines_table(spark, [None, "a", "b"]), 2)), []) == ["a", "b"]


def test_batch_size_must_be_positive(spark):
    with pytest.raises(ValueError):
        next(shard_batches(lines_table(spark, ["a"]), 0))
