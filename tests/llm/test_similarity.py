import random

import numpy as np

from vitrina.llm import similarity
from vitrina.llm.similarity import comparisons, similar_documents, sketch_keys


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(docs):
    sets = [(i, shingles(t)) for i, t in docs]
    label = {i: i for i, _ in docs}
    pairs = [(i, j) for i, a in sets for j, b in sets if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in docs:
        for i, j in pairs:
            label[i] = label[j] = min(label[i], label[j])
    return {i: (len(s), label[i]) for i, s in sets}


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(3)
    for size in [*range(1, 40), 63, 64, 65, 100, 127, 128, 300, 1000]:
        for _ in range(30):
            a = np.unique(rng.integers(0, 2**64, size, np.uint64, endpoint=False))
            # The largest change that still links: some shingles go and others come.
            gone = rng.integers(0, size // 9 + 1)
            come = max(0, int(size * 1.25 - gone * 2.25))
            b = np.unique(np.concatenate([a[gone:], rng.integers(0, 2**64, rng.integers(0, come + 1), np.uint64)]))
            common = len(np.intersect1d(a, b))
            if 100 * common >= 80 * (len(a) + len(b) - common):
                assert set(sketch_keys(a).tolist()) & set(sketch_keys(b).tolist())


def test_classes_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CHUNK", 16)
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(25))
    texts = [None, "", " \n", "one", "One", "a b c", "A b\x0bc", "a\xa0b c", "a b c d", "a b c d e", "long " * 20_000]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(5, 120))]
        for _ in range(rng.choice([1, 3, 40])):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                at = rng.randrange(len(words))
                words[at : at + rng.randint(0, 1)] = [rng.choice(vocabulary)]
            texts.append(" ".join(words) + rng.choice(["", "", f" {passage}"]))
    texts += texts[20:60]
    rng.shuffle(texts)
    docs = [(i * 3 - 40, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, node string, group int")
    out = similar_documents(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute(docs) and len(out) == len(docs)
    assert similar_documents(table.limit(0)).count() == 0


def test_a_chain_of_unlike_sets_is_not_compared_as_a_whole(spark, monkeypatch):
    """Each set shares a key with the next one only, so it takes part in few comparisons, however long the chain."""
    monkeypatch.setattr(similarity, "CHUNK", 4)
    nodes = [*range(400)]
    random.Random(5).shuffle(nodes)
    sketches = spark.createDataFrame([(n, [i, i + 1]) for i, n in enumerate(nodes)], "node long, keys array<long>")
    cells = {r.node: {tuple(c)[:4] for c in r.cells} for r in comparisons(sketches).collect()}
    assert all(cells[a] & cells[b] for a, b in zip(nodes, nodes[1:]))
    assert max(map(len, cells.values())) <= 6
