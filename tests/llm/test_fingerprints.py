import hashlib
import random
from collections import Counter

from vitrina.llm.fingerprints import SAMPLES, edited_fingerprints


def bag(text):
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def jaccard(a, b):
    keys = a.keys() | b.keys()
    return sum(min(a[k], b[k]) for k in keys) / sum(max(a[k], b[k]) for k in keys) if keys else 1.0


def test_likeness_follows_the_generalised_jaccard_similarity(spark):
    rng = random.Random(9)
    texts = [None, "", "one", "été 😀 " * 3, "same words again " * 40, "same words again " * 60, "same words again " * 60]
    while len(texts) < 160:
        loop = " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(5, 30)))
        texts.append(f"{loop} " * rng.randint(1, 9) + " ".join(rng.choice("xyz") * i for i in range(rng.randint(1, 60))))
    docs = [(i * 7 - 20, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(docs)
    out = {r.doc_id: r for r in edited_fingerprints(spark.createDataFrame(docs, "doc_id long, text string, n_chars string")).collect()}
    ordered = sorted((d[0], d[1] or "") for d in docs)[::-1]
    assert len(out) == len(ordered)
    errors = []
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        third, row = len(text) // 3, out[doc_id]
        edited = text[: len(text) - third] + following[:third]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert len(row.fingerprint) == len(row.edited_fingerprint) == 8 * SAMPLES
        errors += [row.near_edited - jaccard(bag(text), bag(edited)), row.near_next - jaccard(bag(text), bag(following))]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert max(map(abs, errors)) < 0.45 and sum(e * e for e in errors) / len(errors) < 0.25 / SAMPLES
    prints = {}
    for doc_id, text in ordered:
        assert prints.setdefault(text, out[doc_id].fingerprint) == out[doc_id].fingerprint


def test_empty_table_and_single_row(spark):
    docs = spark.createDataFrame([(3, "a b c d e f")], "doc_id long, text string")
    assert edited_fingerprints(docs.limit(0)).count() == 0
    assert edited_fingerprints(docs).first().near_next == 1.0


def test_ids_may_lie_far_apart(spark):
    ids = [-(2**63), -5, 0, 1, 2**62, 2**63 - 1]
    out = edited_fingerprints(spark.createDataFrame([(i, f"{i} word " * 6) for i in ids], "doc_id long, text string")).collect()
    texts = {i: f"{i} word " * 6 for i in ids}
    for row in out:
        text, following = texts[row.doc_id], texts[ids[ids.index(row.doc_id) - 1]]
        third = len(text) // 3
        assert row.edited_sha256 == hashlib.sha256((text[: len(text) - third] + following[:third]).encode()).hexdigest()
    assert len(out) == len(ids)
