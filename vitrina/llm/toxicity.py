"""Toxicity scores from class-conditional Kneser-Ney language models.

A word is a stem of four letters and an ending.  One model of toxic and one
of ordinary texts give the probability of a stem and of an ending after its
stem.  Where a class knows a stem or an ending poorly, its model backs off
to counts that both classes share: how many different endings a stem takes,
and how many stems an ending follows.  A rare form of an abusive word thus
weighs what its stem weighs, and a rare ordinary word weighs nothing.

A text is scored by the difference of the two log-likelihoods per word,
over the whole text and over its most toxic passage.  A logistic curve turns
both into a score.  It is fitted on a sample of labelled texts with models
that have not seen them; the final models count every labelled text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import md5
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.repeats import binary, compressed, original
from vitrina.session import materialize

#: Most labelled texts of each class to fit the curve on, drawn by a hash of their id.
CURVE_PER_CLASS = 5_000
#: Labelled texts in which a word must occur for an entry of its own beside its stem's.
LEAST_TEXTS = 3
STEM_LETTERS = 4
PASSAGE_WORDS = 12
#: Words that a task counts or keeps at a time.
CACHED_WORDS = 150_000
#: Documents passed on at once.
ROWS_AT_ONCE = 1_000
WORD = re.compile(r"\w+")


class Model(NamedTuple):
    """How much likelier toxic texts make a stem, an unknown ending after it, and a known one (logarithms).

    Known endings are kept as sorted ``word_key`` numbers of their words and
    the gains beside them, 12 bytes a word.
    """

    stems: dict[str, tuple[float, float]]
    words: np.ndarray
    endings: np.ndarray
    unknown_stem: float
    curve: np.ndarray


def word_key(word: str) -> int:
    """The first 60 bits of the word's MD5 sum."""
    return int(md5(word.encode()).hexdigest()[:15], 16)


class Gains(dict):
    """What a word adds to the toxic log-likelihood over the ordinary one, kept for each word in a task."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        stem, ending = self.model.stems.get(word[:STEM_LETTERS], (self.model.unknown_stem, 0.0))
        key = word_key(word)
        at = self.model.words.searchsorted(key)
        if at < len(self.model.words) and self.model.words[at] == key:
            ending = float(self.model.endings[at])
        self[word] = gain = stem + ending
        return gain

    def features(self, text: str | None) -> tuple[float, float]:
        """Gain per word of the whole text and of its most toxic passage."""
        words = WORD.findall((text or "").lower())
        if not words:
            return 0.0, 0.0
        total = np.cumsum([0.0, *map(self.__getitem__, words)])
        span = min(PASSAGE_WORDS, len(words))
        return total[-1] / len(words), (total[span:] - total[:-span]).max() / PASSAGE_WORDS

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The features and the score of each text."""
        features = np.array([self.features(t.as_py()) for t in texts]).reshape(-1, 2)
        return features, 1 / (1 + np.exp(-np.clip(design(features) @ self.model.curve, -30, 30)))


def design(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def fit_curve(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method."""
    x, weights = design(features), np.zeros(features.shape[1] + 1)
    ridge = np.diag([1e-6] + [1e-2] * features.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - ridge @ weights
        weights += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, slope)
    return weights


def discount(ones: int, twos: int) -> float:
    """The absolute discount, by how many counts are one and two."""
    return ones / (ones + 2 * twos) if ones and twos else 0.5


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of ``documents`` that have a label, ``compressed``, with it.

    Labels grow with the texts, so neither is sent to all tasks whole.
    """
    return compressed(binary(documents, [])).join(labels.hint("shuffle_hash"), "doc_id")


def word_counts(labelled: DataFrame) -> DataFrame:
    """``word``, its occurrences in toxic (``t``) and ordinary (``o``) texts, and the texts that hold it.

    ``labelled`` has texts that are ``compressed``, and ``toxic``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary, toxic, texts = counters = Counter(), Counter(), Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(texts, pa.string())]
            columns += [pa.array([c[w] for w in texts], pa.int64()) for c in (toxic, ordinary, texts)]
            return pa.RecordBatch.from_arrays(columns, names=["word", "t", "o", "texts"])

        for batch in batches:
            for label, text in zip(batch["toxic"].to_pylist(), original(batch)):
                words = WORD.findall(text.decode().lower())
                counters[label].update(words)
                texts.update(set(words))
                if len(texts) >= CACHED_WORDS:
                    yield counted()
                    for c in counters:
                        c.clear()
        yield counted()

    return summed(labelled.select("toxic", "text", "n_bytes").mapInArrow(count, "word string, t long, o long, texts long"))


def summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("t", "o", "texts")))


def fit_model(words: DataFrame) -> Model:
    """Both language models from ``word_counts``, kept as the differences that a score needs."""
    words = words.withColumns({"stem": F.substring("word", 1, STEM_LETTERS), "ending": F.expr(f"substring(word, {STEM_LETTERS + 1})")})
    classes = ("t", "o")
    ones_twos = [F.count_if(F.col(c) == n).alias(f"{c}{n}") for c in classes for n in (1, 2)]
    known = words.agg(F.count("*").alias("n"), *ones_twos).first()
    n = max(known["n"], 1)
    cut = {c: discount(known[f"{c}1"], known[f"{c}2"]) for c in classes}

    stems = words.groupBy("stem").agg(
        F.count("*").alias("endings"),
        *(F.sum(c).alias(c) for c in classes),
        *(F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in classes),
    )
    seen = stems.agg(
        *ones_twos, *(F.sum(c).alias(c) for c in classes), *(F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in classes)
    ).first()
    total = {c: max(seen[c] or 0, 1) for c in classes}
    stem_cut = {c: discount(seen[f"{c}1"], seen[f"{c}2"]) for c in classes}
    rare = {c: max(stem_cut[c] * seen[f"kinds_{c}"], 0.5) / total[c] for c in classes}

    zero, gain = F.lit(0.0), lambda p: F.log(p("t")) - F.log(p("o"))
    stem_p = lambda c: F.greatest(F.col(c) - stem_cut[c], zero) / total[c] + rare[c] * F.col("endings") / n
    left = lambda c: F.when(F.col(c) > 0, F.greatest(cut[c] * F.col(f"kinds_{c}"), F.lit(1e-3)) / F.col(c)).otherwise(1.0)
    table = stems.select("stem", gain(stem_p).alias("gain"), gain(left).alias("unknown")).toArrow().to_pydict()

    after = stems.select("stem", *(F.greatest(c, F.lit(1)).alias(f"seen_{c}") for c in classes), *(left(c).alias(f"left_{c}") for c in classes))
    follows = words.groupBy("ending").agg((F.count("*") / n).alias("follows"))
    word_p = lambda c: F.greatest(F.col(c) - cut[c], zero) / F.col(f"seen_{c}") + F.col(f"left_{c}") * F.col("follows")
    own = words.where(F.col("texts") >= LEAST_TEXTS).join(after, "stem").join(follows, "ending")
    key = F.conv(F.substring(F.md5(F.col("word").cast("binary")), 1, 15), 16, 10).cast("long")
    entries = own.select(key.alias("key"), gain(word_p).cast("float").alias("gain")).toArrow()
    keys = entries["key"].to_numpy()
    order = np.argsort(keys)
    return Model(
        dict(zip(table["stem"], zip(table["gain"], table["unknown"]))),
        keys[order],
        entries["gain"].to_numpy()[order],
        log(rare["t"] / rare["o"]),
        np.array([-2.0, 1.0, 1.0]),
    )


def measured(documents: DataFrame, model: Model, key: str) -> DataFrame:
    """``key`` of each row with the two features of its whole text and the score."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = Gains(sent.value)
        for batch in batches:
            features, score = gains.scores(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (*features.T, score))], names=[key, "whole", "peak", "score"]
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, "text").mapInArrow(measure, f"{key} {kind}, whole double, peak double, score double")


def learn_toxicity(documents: DataFrame, labels: DataFrame, learn: Column) -> Model:
    """A model from the labels (``doc_id``, ``toxic`` 0 or 1) for which ``learn``, a condition on ``doc_id``, holds.

    Words are counted in all of these texts.  The curve is fitted on at most
    a fifth of them and ``CURVE_PER_CLASS`` of each class, by models without
    them.  The model is sent to all tasks; it grows with the number of
    distinct words, not with the texts.  Rows with a null label are not
    learnt from.  Where labels of a class are missing, a fixed curve is used.
    """
    drawn = F.xxhash64("doc_id")
    usable = materialize(
        labels.select("doc_id", F.col("toxic").cast("int")).where(learn & F.col("toxic").isin(0, 1)).dropDuplicates(["doc_id"])
    )
    fifth = usable.where(F.pmod(drawn, F.lit(5)) == 0)
    toxic, ordinary = (fifth.where(F.col("toxic") == c).orderBy(drawn, "doc_id").limit(CURVE_PER_CLASS) for c in (1, 0))
    sample = materialize(toxic.union(ordinary))
    texts = documents.select("doc_id", "text").where(learn)
    unseen = materialize(texts.join(F.broadcast(sample), "doc_id"))
    others = usable.join(F.broadcast(sample), "doc_id", "left_anti")
    counts = materialize(word_counts(labelled_texts(texts, others)))
    model = fit_model(materialize(summed(counts.union(word_counts(compressed(binary(unseen, ["toxic"])))))))
    features = measured(unseen, fit_model(counts), "toxic").toPandas()
    if features["toxic"].nunique() == 2:
        model = model._replace(curve=fit_curve(features[["whole", "peak"]].to_numpy(), features["toxic"].to_numpy(float)))
    return model


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``whole``, ``peak`` and ``score`` (0 to 1) of every row of ``documents``.

    Empty and null texts get the score of a text that favours neither
    class.  Other columns are ignored.
    """
    return measured(documents, model, "doc_id")


def keep_ordinary(documents: DataFrame, model: Model) -> DataFrame:
    """The rows of ``documents``, in all their columns, whose ``text`` scores below 0.5."""
    sent, at = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = Gains(sent.value)
        for whole in batches:
            for start in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                yield batch.filter(pa.array(gains.scores(batch.column(at))[1] < 0.5))

    return documents.mapInArrow(keep, documents.schema)
