import random

import numpy as np
import pytest

from vitrina.llm import negatives
from vitrina.llm.negatives import hard_negatives


def brute(rows, is_anchor):
    """Negatives by scoring every row for every anchor."""
    def best(anchor, same, fits):
        i, label, a = anchor
        scored = [
            (-sum(x * y for x, y in zip(a, b)), j)
            for j, other, b in rows
            if j != i and (other == label) == same and len(a) == len(b)
        ]
        return sorted(s for s in scored if fits(-s[0]))[:5]

    return sorted(
        (anchor[0], of, rank, j, -p, -s)
        for anchor in rows
        if is_anchor(anchor[0])
        for p, of in best(anchor, True, lambda s: True)
        for rank, (s, j) in enumerate(best(anchor, False, lambda s: 80 * -p <= 100 * s <= 100 * -p), 1)
    )


@pytest.mark.parametrize("size", [30, 100_000])
def test_equals_scoring_everything(spark, monkeypatch, size):
    monkeypatch.setattr(negatives, "SLAB_ROWS", size)
    monkeypatch.setattr(negatives, "LEAF_ROWS", 8)
    rng = random.Random(5)
    # Clusters of different lengths, many equal rows, and few distinct values, so that scores tie.
    good = [(i, i % 3, [float(rng.randint(0, 2) + 4 * (i % 7 == d)) for d in range(6)]) for i in range(300)]
    good += [(i, i % 2, [1.0] * 6) for i in range(300, 420)] + [(500, 1, [2.0, 1.0]), (510, 2, [1.0, 1.0]), (520, 1, [3.0, 3.0])]
    good += [(i, i % 2, []) for i in (600, 601, 602)] + [(610, 0, [-9.0] * 6)]
    bad = [(700, None, [1.0] * 6), (710, 1, None), (720, 1, [1.0, None]), (730, 1, [float("nan")] * 6), (740, 1, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in good + bad], "id long, label int, vector array<double>, score string")
    out = hard_negatives(table.repartition(5), table["id"] % 10 == 0, 5, 5, 80, 100).collect()
    assert sorted(map(tuple, out)) == brute(good, lambda i: i % 10 == 0)


def test_far_subtrees_are_skipped(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = np.round(100 * np.eye(4)[np.arange(4000) % 4] + rng.normal(0, 3, (4000, 4)))
    space = negatives.Space(4, float(np.square(vectors).sum(axis=1).max()))
    rows = np.zeros(4000, negatives.ROW)
    rows["id"], rows["label"], rows["width"] = np.arange(4000), 1, 4
    queries = np.array([(-1, 0, 0, 4, 9000.0, 11000.0)], negatives.QUERY)
    seen = []
    real = negatives.Search.score
    monkeypatch.setattr(negatives.Search, "score", lambda self, asked, r, v: (seen.append(len(r)), real(self, asked, r, v)))
    search = negatives.Search(space, queries, vectors[:1], 5, False)
    search.visit(negatives.grow(space.lifted(vectors), space, np.arange(4000)), np.arange(1), rows, vectors)
    scores = vectors @ vectors[0]
    assert search.scores[0].tolist() == sorted(scores[(scores >= 9000) & (scores <= 11000)])[::-1][:5]
    assert sum(seen) < 1500


def test_empty_table(spark):
    table = spark.createDataFrame([], "id long, label int, vector array<double>")
    assert hard_negatives(table, table["id"] == 1, 5, 5, 80, 100).count() == 0
