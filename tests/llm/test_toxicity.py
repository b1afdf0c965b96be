import random

from pyspark.sql import functions as F

from vitrina.llm.repeats import original
from vitrina.llm.toxicity import keep_ordinary, labelled_texts, learn_toxicity, score_toxicity


def test_held_out_texts_and_unseen_forms_are_told_apart(spark):
    rng = random.Random(11)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    plain = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(800)]
    # Invented abusive stems; every text uses its own endings.
    rude = lambda: rng.choice(["zorqu", "vexxi", "hujjo"]) + rng.choice(syllables) + rng.choice(syllables)
    rows, labels = [], []
    for i in range(1200):
        words = [rng.choice(plain) for _ in range(rng.randint(20, 200))]
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randint(0, len(words)), rude())
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 4 == 0) if i % 50 else None))
    rows += [(5000, None, "x"), (5001, "", "x"), (5001, "", "x"), (5002, "word " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = learn_toxicity(docs, table, F.col("doc_id") % 3 != 0)
    out = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert {r.doc_id for r in keep_ordinary(docs, model).collect()} == {i for i, s in out.items() if s < 0.5}
    held = [i for i in range(1200) if i % 3 == 0]
    assert sum((out[i] >= 0.5) == (i % 4 == 0) for i in held) >= 0.97 * len(held)
    assert len(out) == 1203 and all(0 <= s <= 1 for s in out.values()) and out[5000] == out[5001] < 0.5


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = learn_toxicity(docs, none, F.lit(True))
    assert score_toxicity(docs, model).count() == 1
    assert score_toxicity(docs.limit(0), learn_toxicity(docs.limit(0), none, F.lit(True))).count() == 0


def test_every_labelled_text_is_counted(spark):
    docs = spark.range(7000).select(F.col("id").alias("doc_id"), F.lpad(F.col("id").cast("string"), 4, "0").alias("text"))
    model = learn_toxicity(docs, docs.select("doc_id", F.lit(1).alias("toxic")), F.lit(True))
    assert set(model.stems) == {f"{i:04}" for i in range(7000)}


def test_texts_are_sent_to_their_labels_compressed(spark):
    texts = {1: "some words " * 200, 2: "other words é " * 200, 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = labelled_texts(docs, spark.createDataFrame([(2, 1), (3, 0), (4, 1)], "doc_id long, toxic int"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    table = found.toArrow()
    assert sum(len(text) for text in table["text"].to_pylist()) < 200
    back = {i: text.decode() for batch in table.to_batches() for i, text in zip(batch["doc_id"].to_pylist(), original(batch))}
    assert back == {2: texts[2], 3: ""}
