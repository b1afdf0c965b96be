"""Remove passages that documents repeat from earlier ones, byte by byte.

Every window of ``LENGTH`` bytes has a key, the smallest hash of the short
strings in it, so equal windows have equal keys wherever they stand.
Neighbouring windows mostly share one; such a run and its bytes form a
stretch.  Only stretches whose key occurs in several documents are
compared.  An enhanced suffix array over the stretches of a task gives
their maximal repeats with all occurrences, and each occurrence is removed
from every document but the first that has it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from vitrina.llm.similarity import MIX, mixed

LENGTH = 50
#: Bytes hashed together; a multiple of eight.
GRAM = 16
#: Windows in one stretch at most, so that monotonous text has short stretches as well.
RUN = 64
#: Short keys take less room in a shuffle.  Two that agree by chance cost a comparison and change no result.
KEY_BITS = 40
#: Texts compressed before they are passed on.
TEXTS_AT_ONCE = 1_000
#: The part of a key that picks a document's stretches.
PICKED = 2**31 - 1


def window_keys(text: np.ndarray) -> np.ndarray:
    """The key of each window of ``text``, an array of bytes; none if it is shorter than a window."""
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64)
    words = np.ndarray(len(text) - 7, "<u8", text.tobytes(), strides=(1,))
    count = len(text) - GRAM + 1
    least = np.zeros(count, np.uint64)
    for at in range(0, GRAM, 8):
        least = mixed(least + words[at : at + count] * MIX)
    span, wanted = 1, LENGTH - GRAM + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least >> np.uint64(64 - KEY_BITS)


def stretches(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of windows with one key starts and ends."""
    if not len(keys):
        return np.zeros((2, 0), np.int64)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    lengths = np.diff(np.append(starts, len(keys)))
    if lengths.max() > RUN:
        starts = np.unique(np.concatenate([np.arange(s, s + n, RUN) for s, n in zip(starts, lengths)]))
    return starts, np.append(starts[1:], len(keys))


def repeated_suffixes(buffer: bytes, starts: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Those of ``starts`` where a maximal repeat may begin.

    The next ``LENGTH`` bytes must start elsewhere too, and not always after
    the same byte.  ``before`` has the byte before each start, or a number
    of its own where a text begins.
    """
    if len(starts) < 2:
        return starts[:0]
    words = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    digest = np.zeros(len(starts), np.uint64)
    for at in (*range(0, LENGTH - 7, 8), LENGTH - 8):
        digest = mixed(digest + words[starts + at] * MIX)
    order = np.argsort(digest)
    digest, before = digest[order], before[order]
    heads = np.flatnonzero(np.concatenate([[True], digest[1:] != digest[:-1]]))
    diverse = np.minimum.reduceat(before, heads) < np.maximum.reduceat(before, heads)
    return starts[order[np.repeat(diverse, np.diff(np.append(heads, len(order))))]]


def merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(document, start, stop) in order, with spans of one document that touch made one."""
    result: list[tuple[int, int, int]] = []
    for doc_id, start, stop in sorted(spans):
        if result and result[-1][0] == doc_id and start <= result[-1][2]:
            result[-1] = (doc_id, result[-1][1], max(stop, result[-1][2]))
        else:
            result.append((doc_id, start, stop))
    return result


def common_prefix(a: bytes, b: bytes) -> int:
    if a == b:
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def maximal_repeats(texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Length and all occurrences (text, offset) of each repeat of ``LENGTH`` bytes or more that can't be extended.

    Suffixes are sorted, and their common prefixes with their neighbours
    scanned with a stack, whose entries are the open nodes of the
    common-prefix interval tree.  A node is a repeat that can't grow to the
    right; it can't grow to the left if its occurrences follow different
    bytes or one begins a text.  Of the repeats at one place the longest
    comes first.
    """
    buffer = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    own = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    starts = np.flatnonzero(ends[own] - np.arange(len(own)) >= LENGTH)
    begins = ends - [len(t) for t in texts]

    def preceding(starts: np.ndarray) -> np.ndarray:
        return np.where(starts > begins[own[starts]], np.frombuffer(buffer, np.uint8)[starts - 1], -1 - starts)

    starts = repeated_suffixes(buffer, starts, preceding(starts))
    suffixes = sorted((buffer[s:end], s) for s, end in zip(starts.tolist(), ends[own[starts]].tolist()))
    shared = [common_prefix(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:])]
    starts = np.array([s for _, s in suffixes], np.int64)
    before = preceding(starts).tolist()
    places = list(zip(own[starts].tolist(), (starts - begins[own[starts]]).tolist()))
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*shared, 0]):
        left = i
        while stack and stack[-1][0] > length:
            depth, left = stack.pop()
            if len(set(before[left : i + 1])) > 1:
                yield depth, places[left : i + 1]
        if length >= LENGTH and (not stack or stack[-1][0] < length):
            stack.append((length, left))


def binary(documents: DataFrame, carried: Sequence[str]) -> DataFrame:
    text = F.coalesce("text", F.lit("")).cast("binary")
    return documents.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"), *carried)


def compressed(texts: DataFrame) -> DataFrame:
    """``texts`` with each ``text`` compressed by itself, which saves a third of their shuffle; see ``original``."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                packed = [pa.compress(text.as_buffer(), codec="zstd", asbytes=True) for text in batch["text"]]
                yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(packed, pa.binary()))

    return texts.mapInArrow(compress, texts.schema)


def original(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts of a batch of ``compressed`` rows, one at a time."""
    for text, size in zip(batch["text"], batch["n_bytes"].to_pylist()):
        yield pa.decompress(text.as_buffer(), size, codec="zstd", asbytes=True) if size else b""


def keys_by_document(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``key`` of every stretch; a copy is passed over if its task has read one with a smaller id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[bytes, int] = {}
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = text.as_py()
                if len(raw) < LENGTH or least.get(digest := sha256(raw).digest(), doc_id + 1) <= doc_id:
                    continue
                least[digest] = doc_id
                keys = np.unique(window_keys(np.frombuffer(raw, np.uint8))).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), doc_id)), pa.array(keys)], names=["doc_id", "key"]
                )

    return documents.select("doc_id", "text").mapInArrow(read, "doc_id long, key long")


STRETCHES = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("start", pa.int64()), ("bytes", pa.binary()), ("stop", pa.int64())])


def stretches_with(texts: DataFrame) -> DataFrame:
    """The stretches of ``compressed`` texts whose key is picked by the array ``keys``.

    One that the task has met in a document with a smaller id is known to
    repeat it.  Such stretches come joined, without ``key`` and ``bytes``
    to be compared; so of a passage in very many documents each task sends
    its bytes about once.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[bytes, int] = {}
        for batch in batches:
            for doc_id, text, wanted in zip(batch["doc_id"].to_pylist(), original(batch), batch["keys"]):
                keys = window_keys(np.frombuffer(text, np.uint8)).view(np.int64)
                starts, ends = stretches(keys)
                held = np.isin(keys[starts] & PICKED, wanted.values.to_numpy())
                starts, ends = starts[held], ends[held] + LENGTH - 1
                sent, known = [], []
                for key, start, stop in zip(keys[starts].tolist(), starts.tolist(), ends.tolist()):
                    piece = text[start:stop]
                    if least.get(piece, doc_id) < doc_id:
                        known.append((doc_id, start, stop))
                    else:
                        least[piece] = doc_id
                        sent.append((doc_id, key, start, piece, None))
                sent += [(doc_id, None, start, None, stop) for _, start, stop in merged(known)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*sent)) or [[]] * 5, STRETCHES.types)], schema=STRETCHES)

    return texts.mapInArrow(cut, "doc_id long, key long, start long, bytes binary, stop long")


def repeated_spans(found: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``stop`` of what repeats an earlier document, overlaps included."""
    first = F.min("doc_id").over(Window.partitionBy("key", "bytes"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kept = ["doc_id", "start", "stop"], []
        for batch in batches:
            later = pc.or_(pc.greater(batch["doc_id"], batch["_first"]), pc.is_valid(batch["stop"]))
            whole = batch.filter(later)
            stop = pc.coalesce(whole["stop"], pc.add(whole["start"], pc.binary_length(whole["bytes"]).cast(pa.int64())))
            yield pa.RecordBatch.from_arrays([whole["doc_id"], whole["start"], stop], names=names)
            kept.append(batch.filter(pc.invert(later)))
        if not kept:
            return
        # Rows come sorted by key.  A key with one stretch left has nothing to be compared with.
        table = pa.Table.from_batches(kept)
        key = table["key"].to_numpy()
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])[: len(key) + 1]
        table = table.filter(pa.array(same[:-1] | same[1:]))
        doc_ids, starts, pieces = (table[c].to_pylist() for c in ("doc_id", "start", "bytes"))
        longest: dict[tuple[int, int], int] = {}
        for length, places in maximal_repeats(pieces):
            owner = min(doc_ids[i] for i, _ in places)
            for place in places:
                if doc_ids[place[0]] > owner:
                    longest.setdefault(place, length)
        spans = [(doc_ids[i], starts[i] + at, starts[i] + at + length) for (i, at), length in longest.items()]
        columns = list(zip(*merged(spans))) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    # Stretches known to be repeats have no key and may go anywhere.
    spread = found.withColumn("key", F.coalesce("key", F.xxhash64("doc_id")))
    dealt = spread.repartition("key").withColumn("_first", first).select("doc_id", "key", "start", "bytes", "stop", "_first")
    return dealt.mapInArrow(scan, "doc_id long, start long, stop long")


def strip_repeats(documents: DataFrame, whole_characters: bool = False, carried: Sequence[str] = ()) -> DataFrame:
    """Every document without the bytes that lie in a string of ``LENGTH`` bytes from an earlier one.

    Earlier means a smaller ``doc_id``, which must be unique.  Strings are
    judged on the texts as given.  Returns ``doc_id``, ``kept`` (the
    remaining bytes in order), ``n_bytes``, and ``spans``, the maximal
    removed runs as an array of (start, stop).  A null text counts as
    empty; texts shorter than ``LENGTH`` bytes and rows without a
    ``doc_id`` stay whole.  With ``whole_characters``, ``kept`` also leaves
    out characters of which a part was removed.  The columns named in
    ``carried`` follow; others are ignored.
    """
    texts = binary(documents.where("doc_id is not null"), carried)
    # Both joins below ask for the same rows and columns, so Spark shuffles the texts once.
    sent = compressed(texts).where("doc_id is not null")
    hashed = texts.select("doc_id", F.unhex(F.md5("text")).alias("_text"))
    owners = hashed.groupBy("_text").agg(F.min("doc_id").alias("_owner"), F.count("*").alias("_copies")).where("_copies > 1")
    copies = hashed.join(owners, "_text").where("doc_id > _owner").select("doc_id")

    keys = keys_by_document(texts)
    across = Window.partitionBy("key")
    shared = keys.withColumns({"_low": F.min("doc_id").over(across), "_high": F.max("doc_id").over(across)}).where("_low < _high")
    wanted = shared.groupBy("doc_id").agg(F.collect_list(F.col("key").bitwiseAND(F.lit(PICKED)).cast("int")).alias("keys")).join(copies, "doc_id", "left_anti")
    spans = repeated_spans(stretches_with(sent.join(wanted, "doc_id")))
    found = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    whole = copies.select("doc_id", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(2**62).alias("stop"))).alias("found"))

    added = [StructField("kept", BinaryType()), StructField("n_bytes", LongType()), StructField("spans", found.schema["found"].dataType)]
    result = StructType([documents.schema["doc_id"], *added, *(documents.schema[c] for c in carried)])

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(original(batch), batch["found"].to_pylist()):
                found = found if found and len(text) >= LENGTH else []
                spans = [s[1:] for s in merged([(0, f["start"], min(f["stop"], len(text))) for f in found])]
                edges = [0, *(x for span in spans for x in span), len(text)]
                parts = [text[a:b] for a, b in zip(edges[::2], edges[1::2])]
                if whole_characters and spans:
                    parts = [part.decode("utf-8", "ignore").encode() for part in parts]
                rows.append((b"".join(parts), [{"start": a, "stop": b} for a, b in spans]))
            kept, spans = zip(*rows) if rows else ([], [])
            runs = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), batch["n_bytes"], runs, *(batch[c] for c in carried)], names=result.names
            )

    unnamed = compressed(binary(documents.where("doc_id is null"), carried)).withColumn("found", F.lit(None).cast(found.schema["found"].dataType))
    judged = sent.join(found.union(whole), "doc_id", "left").select(*unnamed.columns)
    return judged.union(unnamed).mapInArrow(strip, result)
