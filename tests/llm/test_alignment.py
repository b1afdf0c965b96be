import hashlib
import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vitrina.llm import alignment
from vitrina.llm.alignment import align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ZEROS = (0, 0, 0, 0, 0, 0, "")

TEXTS = [
    "Plain words, plain words; and the tokenizers' own ideas.",
    "  two  spaces \n\n and\ttabs    kept ",
    "<s> <|endoftext|> </s> are only text",
    "Überraschung façade ñandú 漢字とかな 🙂🙂 é",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab 1234567890 http://a.example/x?y=%20z",
    " \x1c x \x85 y",
    "ab▁c turns into a space",
    "",
    None,
    " ",
    "words " * 3000,
    "x" + "a" * 4001 + "漢" * 999 + "=-" * 2000,
    "Plain words, plain words; and the tokenizers' own ideas.",
]


def brute(texts):
    """Groups and links read off whole encodings, byte by byte."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    bytes_of = alignment.byte_level_characters()

    def ends(tokens):
        place, found = 0, []
        for i, token in tokens:
            place += len(token)
            found.append((place, i))
        return found

    linked, listings, docs = [], [], Counter()
    for text in texts:
        whole = " " + (text or "")
        encoded = a.encode(whole, add_special_tokens=False)
        a_side = [(i, bytes(bytes_of[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
        b_side = [
            (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
            for i in b.encode(text or "")
        ]
        groups = defaultdict(lambda: ([], []))
        if text and b"".join(t for _, t in a_side) == b"".join(t for _, t in b_side) == whole.encode():
            shared = sorted({e for e, _ in ends(a_side)} & {e for e, _ in ends(b_side)})
            for side, tokens in enumerate((a_side, b_side)):
                for end, i in ends(tokens):
                    groups[next(s for s in shared if s >= end)][side].append(i)
        links = Counter((x, y) for xs, ys in groups.values() for x in xs for y in ys)
        docs.update(links.keys())
        linked.append(links)
        listings.append([groups[end] for end in sorted(groups)])
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    for links, groups in zip(linked, listings):
        listing = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (
            sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), links.total(),
            sum(n for pair, n in links.items() if docs[pair] == best[pair[0]]),
            sum(n * docs[pair] for pair, n in links.items()),
            hashlib.sha256(listing.encode()).hexdigest() if groups else "",
        )


def test_equals_whole_encodings(spark, monkeypatch):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 as pair", "2 as n_a")
    expected = dict(enumerate(brute(TEXTS)))
    assert [expected[i] == ZEROS for i in range(len(TEXTS))] == [i in (6, 7, 8) for i in range(len(TEXTS))]
    for limit, listed in ((alignment.BROADCAST_PAIRS, 10_000), (0, 1)):
        monkeypatch.setattr(alignment, "BROADCAST_PAIRS", limit)
        monkeypatch.setattr(alignment, "LISTED_LINKS", listed)
        assert {row[0]: tuple(row[1:]) for row in align_tokens(table.repartition(3), A, B).collect()} == expected


def test_empty_table_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, "one row"), (1, "one row")], "doc_id long, text string")
    assert align_tokens(table.limit(0), A, B).count() == 0
    rows = align_tokens(table, A, B).collect()
    assert len(rows) == 2 and all(row.count_sum == 2 * row.n_links for row in rows)
