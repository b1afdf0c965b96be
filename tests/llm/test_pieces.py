import hashlib
import os
import random

from vitrina.llm.jobs import encode_documents
from vitrina.llm.pieces import SPACE, decode, encode, encode_words, piece_table


def best(word, scores):
    word, top = word.replace(" ", SPACE), [0.0]
    for end in range(1, len(word) + 1):
        top.append(max(top[s] + scores[word[s:end]] for s in range(end) if word[s:end] in scores))
    return top[-1]


def test_paths_have_the_best_score_of_all(spark):
    rng = random.Random(5)
    scores = {c: -9.0 - i for i, c in enumerate("abc" + SPACE)}
    while len(scores) < 40:
        scores[rng.choice(["", SPACE]) + "".join(rng.choice("abc") for _ in range(rng.randint(1, 5)))] = -rng.uniform(1, 20)
    pieces = [(p, i, s, None) for i, (p, s) in enumerate(scores.items())]
    table = spark.createDataFrame(pieces, "piece string, id int, score double, byte int")
    words = {" " + "".join(rng.choice("abc") for _ in range(rng.randint(1, 14))) for _ in range(80)}
    out = encode_words(spark.createDataFrame([(w,) for w in words], "word string"), table).collect()
    assert {r.word for r in out} == words
    for r in out:
        assert "".join(pieces[i][0] for i in r.ids) == r.word.replace(" ", SPACE)
        assert abs(sum(pieces[i][2] for i in r.ids) - best(r.word, scores)) < 1e-9


def test_texts_come_back_exactly(spark):
    pieces = piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " ", "a", "  two  spaces ", "Zeile\nnächste\ttab\r\n", "😀 ß 漢字 \u0001", "x" * 500, "word " * 3000, "a▁b ▁ ▁▁c", "\0 \0", "no  end" + "ab1" * 1500]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    out = {r.doc_id: r.text or "" for r in decode(encode(docs, pieces), pieces).collect()}
    assert out == {i: t or "" for i, t in enumerate(texts)}
    assert encode(docs.limit(0), pieces).count() == 0


def test_every_document_decodes_to_its_own_text(spark, odd):
    texts = {r.doc_id: hashlib.sha256((r.text or "").encode()).hexdigest() for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert {r.doc_id: r.decoded_sha256 for r in encode_documents(spark, odd).collect()} == texts
