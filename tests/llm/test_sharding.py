import random
import zlib
from collections import Counter, defaultdict

from vitrina.llm.sharding import assign_shards, balanced_bins, best_fit_decreasing


def test_best_fit_takes_the_tightest_bin():
    assert best_fit_decreasing([6, 5, 4, 5], 10) == [0, 1, 0, 1]
    assert best_fit_decreasing([11], 10) is None
    assert best_fit_decreasing([], 10) == []


def test_best_fit_matches_a_plain_scan_of_all_bins():
    rng = random.Random(5)
    for _ in range(50):
        sizes = [rng.randint(1, 50) for _ in range(rng.randint(1, 60))]
        left = []
        for size in sorted(sizes, reverse=True):
            fits = [i for i, room in enumerate(left) if room >= size]
            if fits:
                left[min(fits, key=lambda i: left[i])] -= size
            else:
                left.append(60 - size)
        used = Counter()
        for size, b in zip(sizes, best_fit_decreasing(sizes, 60)):
            used[b] += size
        assert sorted(60 - x for x in used.values()) == sorted(left)


def test_one_huge_group_leaves_the_others_balanced():
    bins = balanced_bins([1000] + [10] * 90, 10)
    used = Counter(bins)
    assert len(used) == 10 and sorted(used.values()) == [1] + [10] * 9


def test_every_row_is_placed_and_copies_stay_together(spark):
    rng = random.Random(1)
    texts = [None, "", "é" * 40] + ["copy of one text"] * 300
    texts += ["w" * rng.randint(0, 200) + str(i) for i in range(900)]
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    out = assign_shards(docs, 4).collect()
    assert sorted(r.doc_id for r in out) == [r[0] for r in rows]
    by_text, slots, bytes_of = defaultdict(set), defaultdict(list), Counter()
    text_of = {r[0]: r[1] for r in rows}
    for r in out:
        raw = (text_of[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        by_text[raw].add(r.shard)
        slots[r.shard].append(r.slot)
        bytes_of[r.shard] += r.size
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == {0, 1, 2, 3}
    assert max(bytes_of.values()) - min(bytes_of.values()) < 0.02 * sum(bytes_of.values())


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), 3).count() == 0
