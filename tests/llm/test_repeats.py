import random

from vitrina.llm.repeats import LENGTH, maximal_repeats, strip_repeats


def brute(docs):
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        raw = (text or "").encode()
        windows = [raw[i : i + LENGTH] for i in range(len(raw) - LENGTH + 1)]
        gone = [False] * len(raw)
        for i, w in enumerate(windows):
            if w in seen:
                gone[i : i + LENGTH] = [True] * LENGTH
        seen.update(windows)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[doc_id] = (len(raw), spans, bytes(b for b, g in zip(raw, gone) if not g))
    return result


def test_bytes_equal_a_scan_of_all_windows(spark):
    rng = random.Random(21)
    letters = lambda n: "".join(rng.choice("abcde é") for _ in range(n))
    passages = [letters(rng.randint(40, 300)) for _ in range(12)]
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 50, "a" * 3000, "ab" * 700, "a" * 51 + "b"]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 5)):
            p = rng.choice(passages)
            cut = rng.randint(0, len(p) // 2)
            parts.append(rng.choice([letters(rng.randint(0, 90)), p, p[cut:], p[: len(p) - cut]]))
        texts.append("".join(parts))
    texts += texts[15:60]
    docs = [(i, t) for i, t in zip(rng.sample(range(-500, 500), len(texts)), texts)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, keys string")
    out = strip_repeats(table).collect()
    assert {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in out} == brute(docs) and len(out) == len(docs)
    assert strip_repeats(table.limit(0)).count() == 0


def test_maximal_repeats_have_all_occurrences():
    a, b = bytes(range(60)), bytes(range(100, 170))
    found = {(n, tuple(sorted(p))) for n, p in maximal_repeats([b"x" + a + b, b"y" + a + b"z", b"w" + a + b + b"q"])}
    assert found == {(60, ((0, 1), (1, 1), (2, 1))), (130, ((0, 1), (2, 1))), } | {f for f in found if f[0] == 70}
    assert all(n != 59 for n, _ in found)


def test_the_longest_repeat_at_a_place_comes_first():
    a, b = bytes(range(60)), bytes(range(100, 170))
    met = {}
    for length, places in maximal_repeats([b"x" + a + b, b"y" + a + b"z", b"w" + a + b + b"q", b"v" + a]):
        for place in places:
            assert met.setdefault(place, length) >= length
    assert met[0, 1] == 130 and met[1, 1] == 60


def test_rows_without_an_id_stay_whole(spark):
    table = spark.createDataFrame([(None, "b" * 60), (1, "b" * 60), (2, "b" * 60)], "doc_id long, text string")
    assert {(r.doc_id, len(r.kept)) for r in strip_repeats(table).collect()} == {(None, 60), (1, 60), (2, 0)}


def test_copies_in_falling_order_of_ids_are_judged_by_the_smallest(spark):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    shared, own = letters(90), letters(80)
    docs = [(9, own + shared), (8, letters(30) + own), (5, own + shared), (3, own + shared), (1, letters(40) + shared)]
    table = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    out = strip_repeats(table).collect()
    assert {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in out} == brute(docs)


def test_texts_are_shuffled_once_with_the_columns_that_follow_them(spark):
    table = spark.createDataFrame([(1, "c" * 60, "x"), (2, "c" * 60, None), (None, "c" * 60, "y")], "doc_id long, text string, lang string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = strip_repeats(table, carried=["lang"])
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert {(r.doc_id, len(r.kept), r.lang) for r in out.collect()} == {(1, 60, "x"), (2, 0, None), (None, 60, "y")}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Texts are compressed for one shuffle, and where they have no id, which needs none.
    assert plan.count("MapInArrow compress") == 2
