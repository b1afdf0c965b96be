import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from vitrina.llm import tokens
from vitrina.llm.packing import complete, pack_pieces, plan_sequences
from vitrina.llm.tokens import tokenize_pieces


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def least_waste(items, room):
    return min(room - sum(c) for n in range(len(items) + 1) for c in combinations(items, n) if sum(c) <= room)


def test_completion_finds_the_least_waste():
    rng = random.Random(3)
    for _ in range(200):
        items = [rng.randint(5, 40) for _ in range(rng.randint(0, 9))]
        left, room = Counter(items), rng.randint(0, 90)
        found = complete(left, sorted(left), room)
        assert not Counter(found) - left
        assert room - sum(found) == least_waste(items, room)


def test_plan_uses_every_piece_once_and_few_sequences():
    rng = random.Random(4)
    for _ in range(20):
        counts = Counter(min(100, int(rng.expovariate(1 / 25)) + 1) for _ in range(2000))
        plan = plan_sequences(counts, 100)
        used = Counter()
        for times, lengths in plan:
            assert sum(lengths) <= 100
            for length in lengths:
                used[length] += times
        assert used == counts
        assert sum(f.times for f in plan) <= -(-sum(k * n for k, n in counts.items()) // 100) + 1


def fewest_sequences(items, capacity):
    """By trying every sequence for every piece."""
    best = len(items)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(items):
            best = len(rooms)
            return
        for i in {room: i for i, room in enumerate(rooms) if room >= items[at]}.values():
            place(at + 1, rooms[:i] + [rooms[i] - items[at]] + rooms[i + 1 :])
        place(at + 1, [*rooms, capacity - items[at]])

    place(0, [])
    return best


def test_plan_needs_the_fewest_sequences():
    assert sum(f.times for f in plan_sequences(Counter([50, 49, 41, 40, 33, 30, 27, 20, 10]), 100)) == 3
    rng = random.Random(7)
    for _ in range(150):
        items = [rng.randint(8, 70) for _ in range(rng.randint(1, 10))]
        plan = plan_sequences(Counter(items), 100)
        assert Counter(x for times, lengths in plan for x in lengths * times) == Counter(items)
        assert all(sum(lengths) <= 100 for _, lengths in plan)
        assert sum(f.times for f in plan) == fewest_sequences(items, 100)


def test_ids_equal_the_tokenizer_s_own_over_whole_texts(spark, tokenizer_path):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer_path)
    texts = [None, "", " \t\n", "It's A test, isn't it? 123  ok", "Éa b c\x1cd é ÀΣ Σ", "x" * 5000,
             "😀😀 ퟿ <|endoftext|> end", "word " * 9000,
             "a<|endoftext|>b. <|EndOfText|>. <|startoftext|>, B.",
             "İstanbul, Ünïted. e\u0301t ①② don't. 12, a.b, ..., ,", "ᄀ\u1161 Ångström ŉ ﬁne ß, SS. _x_ x's. 're"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    ids, sizes = defaultdict(list), defaultdict(list)
    for r in tokenize_pieces(docs, tokenizer_path, 100, 1).orderBy("doc_id", "piece").collect():
        assert r.start == len(ids[r.doc_id]) and r.piece == len(sizes[r.doc_id])
        ids[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
        sizes[r.doc_id].append(r.length)
    for i, text in enumerate(texts):
        assert ids[i] == own.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(n == 100 for n in sizes[i][:-1]) and 1 <= sizes[i][-1] <= 100


def test_a_worker_forgets_rare_words_first(tokenizer_path, monkeypatch):
    monkeypatch.setattr(tokens, "NEW_WORDS", 100)
    monkeypatch.setattr(tokens, "CACHED_WORDS", 1_000)
    known = tokens.WordIds(tokenizer_path)
    for i in range(40):
        words = set(known.words(f"Usual words, {' '.join(f'{chr(97 + i % 26)}{n}x##' for n in range(i * 30, i * 30 + 30))}".encode()))
        known.learn(words)
        assert words <= known.keys() and len(known) < 300
        own = known.tokenizer.encode(" ".join(w.decode() for w in sorted(words)), add_special_tokens=False).ids
        assert np.frombuffer(b"".join(known[w] for w in sorted(words)), "<u4").tolist() == own


def test_sequences_have_no_gaps(spark):
    rng = random.Random(6)
    rows = [(i, 0, 30 if i % 3 else rng.randint(1, 100), "x") for i in range(3000)] + [(5, 0, 30, "x")] * 3
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, offset string")
    out = pack_pieces(pieces, 100).collect()
    assert Counter((r.doc_id, r.length) for r in out) == Counter((r[0], r[2]) for r in rows)
    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 100
    assert pack_pieces(pieces.limit(0), 100).count() == 0
