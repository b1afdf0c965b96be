import random

import numpy as np

from vitrina.llm import topk
from vitrina.llm.topk import best_of_slab, top_k


def brute(queries, vectors, k):
    rows = []
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q and len(a) == len(b))
        rows += [(q, i, v, -s) for i, (s, v) in enumerate(scored[:k], 1)]
    return sorted(rows)


def test_equals_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk, "SLAB_ROWS", 70)
    rng = random.Random(2)
    # Few distinct values make many ties; a drifting mean gives blocks different bounds.
    good = [(i, [float(rng.randint(-3, 3) + i // 80) for _ in range(6)]) for i in range(400)] + [(900, [1.0, 2.0])]
    bad = [(500, None), (501, []), (502, [1.0, None] * 3), (503, [float("nan")] * 6), (504, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in good + bad], "id long, vector array<double>, score string")
    out = sorted(map(tuple, top_k(table.where("id % 7 = 0"), table, 5).collect()))
    assert out == brute([r for r in good if r[0] % 7 == 0], good, 5)
    assert top_k(table.limit(0), table, 5).count() == 0


def test_blocks_with_low_bounds_are_skipped(monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 4)
    vectors = np.vstack([np.full((4, 3), 9.0), np.full((40, 3), 1.0)])
    scores, ids = best_of_slab(np.ones((1, 3)), np.array([-1]), vectors, np.arange(44), 2)
    assert scores.tolist() == [[27.0, 27.0]] and ids.tolist() == [[0, 1]]
