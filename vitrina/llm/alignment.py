"""Alignment of two tokenizers over the same texts.

Tokenizer A is byte-level BPE, tokenizer B a SentencePiece model.  Where a
token of each ends at the same byte, the text is cut; the tokens between two
cuts form a group, and every A token of a group is linked with every B token
of it.  From how many documents hold a pair of ids linked, a model of one
vocabulary can be started from a model of the other.

Most groups hold one token on either side with the same bytes.  An array from
each A id to the B id of the same bytes is computed once, and documents that
hold such a pair are counted in one vector as long as the vocabulary.  Only
other pairs are shuffled to be counted.

No token of the usual vocabularies goes on after a space that follows
something visible.  Texts are then encoded in units that end before such a
space, and each different unit about once per Python worker.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.storage import stored
from vitrina.session import row_count_at_most

BATCH_TEXTS = 100
#: Units whose ids a Python worker keeps from one batch of texts, or task, to the next.
CACHED_UNITS = 400_000
#: Links of one group up to which they are listed one by one; larger groups are counted by distinct ids.
LISTED_LINKS = 10_000
#: Counted pairs that are sent to every task; more are joined by shuffling, with each pair in ``SALTS`` parts.
BROADCAST_PAIRS = 1_000_000
SALTS = 16

TOKENS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
PAIRS = "same_ids array<int>, same_links array<long>, pairs array<long>, pair_links array<long>"


def byte_level_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for their own code; the other bytes
    follow from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = sorted(set(range(256)) - visible)
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def joins_words(token: bytes) -> bool:
    """Whether a token goes on after a space that follows something visible."""
    return re.search(r"\S ", token.decode(errors="replace")) is not None


class Aligner:
    """Both tokenizers, the bytes of their tokens and the B id of the same bytes for each A id."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        codes, vocabulary = byte_level_characters(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(codes[c] for c in token)
        self.b_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(len(self.b))))
        ]
        ids = {token: i for i, token in reversed([*enumerate(self.b_bytes)])}
        self.same = np.array([ids.get(token, -1) for token in self.a_bytes])
        self.splits = not any(map(joins_words, self.a_bytes + self.b_bytes))
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.widths = [np.array([*map(len, side)]) for side in (self.a_bytes, self.b_bytes)]
        # Ids as listed inside a group, then as its last on that side.
        self.listed = [
            np.array([f"{i}{mark}".encode() for mark in ("," + last) for i in range(len(side))])
            for side, last in ((self.a_bytes, "|"), (self.b_bytes, ";"))
        ]

    def units(self, text: str | None) -> list[str]:
        """``text`` with a space before it, cut before spaces that follow something visible."""
        if not text:
            return []
        if not self.splits:
            return [" " + text]
        if "  " in text or text[0].isspace() or text[-1].isspace() or re.search(r"[^\S ] | [^\S ]", text):
            return re.split(r"(?<=\S)(?= )", " " + text)
        return [" " + part for part in text.split(" ")]

    def ids(self, units: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Ids of both sides as 32-bit numbers; None where one does not keep a unit byte by byte."""
        a_ids = [side.ids for side in self.a.encode_batch_fast(units, add_special_tokens=False)]
        b_ids = self.b.encode([unit[1:] for unit in units], num_threads=1)
        packed = []
        for ids in (a_ids, b_ids):
            data, ends = np.array([i for own in ids for i in own], np.int32).tobytes(), np.cumsum([0, *map(len, ids)]) * 4
            packed.append([data[i:j] for i, j in zip(ends.tolist(), ends[1:].tolist())])
        return [
            both if b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b]) == unit.encode() else None
            for unit, a, b, both in zip(units, a_ids, b_ids, zip(*packed))
        ]

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides of each text; none where one does not keep it byte by byte."""
        if len(self.known) > CACHED_UNITS:
            self.known.clear()
        parts = [self.units(text) for text in texts]
        fresh = [*set().union(*parts).difference(self.known)]
        self.known.update(zip(fresh, self.ids(fresh)))
        encoded = []
        for text, units in zip(texts, parts):
            found = [self.known[unit] for unit in units]
            if None in found:  # sides that differ in single units could still agree as a whole
                found = [self.ids([" " + text])[0] or (b"", b"")]
            encoded.append(tuple(np.frombuffer(b"".join([ids[side] for ids in found]), np.int32) for side in (0, 1)))
        return encoded

    def align(self, texts: list[str | None]) -> tuple[list, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Columns ``TOKENS`` of the texts; then text, A id, B id and number of their distinct links."""
        sides = [*zip(*self.encode(texts))]
        a_tokens, b_tokens = ([*map(len, side)] for side in sides)
        a, b = (np.concatenate(side).astype(np.int64) for side in sides)
        text_of = np.repeat(np.arange(len(texts)), a_tokens)
        # Both sides of a text are equally long, so places can run on through all texts.
        a_ends, b_ends = (np.cumsum(width[ids]) for width, ids in zip(self.widths, (a, b)))
        met = np.searchsorted(b_ends, a_ends)
        a_last, b_last = b_ends[met] == a_ends, np.zeros(len(b), bool)
        b_last[met[a_last]] = True
        a_group, b_group = (np.cumsum(last) - last for last in (a_last, b_last))
        a_size, b_size = np.bincount(a_group), np.bincount(b_group)
        a_start, b_start = np.cumsum(a_size) - a_size, np.cumsum(b_size) - b_size

        listing = np.zeros(len(a) + len(b), max(side.dtype for side in self.listed))
        listing[np.arange(len(a)) + b_start[a_group]] = self.listed[0][a + a_last * len(self.a_bytes)]
        listing[np.arange(len(b)) + (a_start + a_size)[b_group]] = self.listed[1][b + b_last * len(self.b_bytes)]
        ends = np.cumsum([0, *np.add(a_tokens, b_tokens)])
        digests = [
            hashlib.sha256(listing[start:end].tobytes().replace(b"\0", b"")[:-1]).hexdigest() if end > start else ""
            for start, end in zip(ends, ends[1:])
        ]

        large = a_size * b_size > LISTED_LINKS
        partners = np.where(large, 0, b_size)[a_group]
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) + np.repeat(b_start[a_group] - np.cumsum(partners) + partners, partners)
        links, times = np.unique((text_of[left] * len(self.a_bytes) + a[left]) * len(self.b_bytes) + b[right], return_counts=True)
        if large.any():
            more = Counter()
            for i, j, n, m in zip(*(x[large].tolist() for x in (a_start, b_start, a_size, b_size))):
                b_times = Counter(b[j : j + m].tolist())
                for x, n_x in Counter(a[i : i + n].tolist()).items():
                    for y, n_y in b_times.items():
                        more[(int(text_of[i]) * len(self.a_bytes) + x) * len(self.b_bytes) + y] += n_x * n_y
            links, place = np.unique(np.concatenate([links, [*more]]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, [*more.values()]])).astype(np.int64)
        texts_and_a, b_ids = np.divmod(links, len(self.b_bytes))
        link_text, a_ids = np.divmod(texts_and_a, len(self.a_bytes))
        groups = np.bincount(text_of[a_last], minlength=len(texts))
        n_links = np.bincount(link_text, times, len(texts)).astype(np.int64)
        return [a_tokens, b_tokens, groups, n_links, digests], link_text, a_ids, b_ids, times


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """The tokenizers of this Python worker; Spark gives a worker one task after another."""
    return Aligner(a_path, b_path)


def linked_tokens(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document its token counts, distinct linked pairs and a ``_row`` number of its own.

    ``same_ids`` are the A ids linked with the B id of the same bytes, and
    ``pairs`` the other pairs, as A id times 2^32 plus B id.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, row = aligner(a_path, b_path), TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                columns, text, a, b, times = tokenizers.align(part.column(1).to_pylist())
                same = tokenizers.same[a] == b

                def lists(values: np.ndarray, chosen: np.ndarray) -> pa.ListArray:
                    ends = np.cumsum([0, *np.bincount(text[chosen], minlength=len(part))])
                    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[chosen]))

                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(part))), part.column(0), *map(pa.array, columns)]
                    + [lists(a.astype(np.int32), same), lists(times, same), lists(a << 32 | b, ~same), lists(times, ~same)],
                    names=["_row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
                           "same_ids", "same_links", "pairs", "pair_links"],
                )
                row += len(part)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(link, f"_row long, doc_id long, {TOKENS}, {PAIRS}")


def count_same(linked: DataFrame) -> DataFrame:
    """``a`` and ``docs``: documents that hold an A id linked with the B id of the same bytes."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(batch.column(0).flatten().to_numpy())
            docs = np.pad(docs, (0, max(0, len(more) - len(docs))))
            docs[: len(more)] += more
        seen = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(docs[seen])], names=["a", "docs"])

    return linked.select("same_ids").mapInArrow(add_up, "a int, docs long").groupBy("a").agg(F.sum("docs").alias("docs"))


def count_pairs(linked: DataFrame) -> DataFrame:
    """``pair``, its A id ``a`` and ``docs``, the documents that hold it, for pairs of other bytes."""
    pairs = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    return pairs.select("pair", F.shiftright("pair", 32).cast("int").alias("a"), "docs")


def align_tokens(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How the tokens of A and B line up in each row's whole ``text``.

    A encodes the text with a space before it; B adds that space itself.
    Strings of special tokens are ordinary text.  Returns ``doc_id``;
    ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links`` between token
    occurrences; ``groups_sha256`` of the ids, listed as
    ``a1,a2|b1;a3|b2``; ``n_best``, the links whose pair is held by as many
    documents as any pair of its A id; and ``count_sum``, the documents
    holding the pair, summed over links.  Null and empty texts, and those
    that a tokenizer does not keep byte by byte, have zeros and an empty
    digest.  Repeated rows count as documents of their own; other columns
    are ignored.
    """
    linked = stored(linked_tokens(documents, a_path, b_path), "linked-tokens")
    same, pairs = stored(count_same(linked), "same-bytes"), stored(count_pairs(linked), "token-pairs")

    # At most one row for each A id.
    most = same.select("a", "docs").union(pairs.select("a", "docs")).groupBy("a").agg(F.max("docs").alias("most"))
    by_id = same.join(most, "a").select("a", "docs", (F.col("docs") == F.col("most")).alias("best")).toPandas()
    docs, best = (np.zeros(by_id["a"].max() + 1 if len(by_id) else 0, np.int64) for _ in range(2))
    docs[by_id["a"]], best[by_id["a"]] = by_id["docs"], by_id["best"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, links = batch.column("same_ids"), batch.column("same_links").flatten().to_numpy()
            ends = np.cumsum([0, *ids.value_lengths().to_numpy()])
            sums = [np.cumsum([0, *(links * of[ids.flatten().to_numpy()])])[ends] for of in (best, docs)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], *(pa.array(np.diff(s)) for s in sums)],
                names=[*batch.schema.names[:-2], "n_best", "count_sum"],
            )

    plain = linked.drop("pairs", "pair_links").mapInArrow(
        weigh, f"_row long, doc_id long, {TOKENS}, n_best long, count_sum long"
    )
    counted = pairs.join(F.broadcast(most), "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    held = linked.select("_row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("_held")).select(
        "_row", F.col("_held.pairs").alias("pair"), F.col("_held.pair_links").alias("links")
    )
    if row_count_at_most(pairs, BROADCAST_PAIRS):
        met = held.join(F.broadcast(counted), "pair")
    else:
        salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        met = held.withColumn("_salt", (F.col("_row") % SALTS).cast("int")).join(
            counted.withColumn("_salt", salt), ["pair", "_salt"]
        )
    others = met.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("_best"),
        F.sum(F.col("links") * F.col("docs")).alias("_sum"),
    )
    return plain.join(others, "_row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
