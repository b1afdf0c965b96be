"""Join documents whose word shingles have a Jaccard similarity of 0.8 or more.

1. Each distinct shingle set gets a parity sketch, and of it a few keys
   such that two linked sets always share one.
2. A set's neighbourhood is the smallest set that it shares a key with.
   Near copies of one text mostly have the same.  Sets are compared within
   their neighbourhood, and with those sets of another one that may be
   linked to it by a key; a chain of neighbourhoods is never compared as a whole.
3. Such comparisons are exact.  Sides of more than ``CHUNK`` sets are
   compared chunk by chunk, each pair of chunks in a task of its own, so no
   task holds more than two chunks.

Copies of a text count as one set throughout, so a text that fills a third
of the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.components import connected_components
from vitrina.session import materialize

#: Two sets link when PERCENT * union <= 100 * intersection.
PERCENT = 80
CHUNK = 512
COLUMNS = 4_096
SHINGLE_WORDS = 5
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers after which every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word in turn: the sum of what each letter gives at its place in the word."""
    letters = np.frombuffer(text, np.uint8)
    space = (letters == 32) | ((letters >= 9) & (letters <= 13))
    at = np.flatnonzero(~space)
    first = np.ones(len(at), bool)
    first[1:] = np.diff(at) > 1
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
    return np.add.reduceat(mixed((place * 256 + letters[at] + 1).astype(np.uint64) * MIX), starts)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles, or of all words together if there are fewer."""
    found = word_hashes((text or b"").lower())
    if not len(found):
        return found
    width = min(SHINGLE_WORDS, len(found))
    shingles = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        shingles = shingles * MIX + found[i : len(found) - width + 1 + i]
    return np.unique(mixed(shingles))


def sketch_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of which two linked sets always share one.

    A set's sketch has a cell for every part of the hash range, with the
    XOR of the hashes that fall there.  Each shingle that only one of two
    sets has changes one cell, so the number of unequal cells is at most
    the symmetric difference, and that is at most a quarter of either set
    if the sets are linked.  Hence among the first ``size / 4 + 1`` cells of
    each, in an order that depends on the cells' contents only, one is
    common to both.  Cells with most shingles come first, as they say most.

    The number of cells follows the size band, a power of two; sets near
    the top of a band have a sketch for the next band too.
    """
    size = len(shingles)
    band, needed = size.bit_length() - 1, size // 4 + 1
    keys = []
    for b in (band, band + 1)[: 1 + (5 * size >= 4 * 2 ** (band + 1))]:
        cells = max(1, 3 * 2**b // 5)
        cell = ((shingles >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        parity = np.bitwise_xor.reduceat(mixed(shingles), starts)
        key = mixed(parity ^ (cell[starts] * MIX) ^ np.uint64(b))
        held = np.diff(np.append(starts, size))
        first = np.lexsort((key, -held))[:needed]
        keys.append(key[first])
        if len(first) < needed:
            empty = np.setdiff1d(np.arange(cells, dtype=np.uint64), cell[starts])[: needed - len(first)]
            keys.append(mixed((empty * MIX) ^ np.uint64(b) ^ np.uint64(1 << 40)))
    return np.concatenate(keys)


SKETCHES = "doc_id long, n_shingles long, node long, keys array<long>"


def sketched(documents: DataFrame) -> DataFrame:
    """Set size, a hash of the set (null if empty) and the sketch keys of each document.

    Only the first copy of a set in each task carries the keys.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py())
                node = xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None
                keys.append(None if node is None or node in seen else sketch_keys(shingles).view(np.int64))
                seen.add(node)
                sizes.append(len(shingles))
                nodes.append(node)
            columns = (batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(list(columns), names=["doc_id", "n_shingles", "node", "keys"])

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(sketch, SKETCHES)


def comparisons(sketches: DataFrame) -> DataFrame:
    """``node`` and ``cells``, the comparisons that each set takes part in.

    Two sets with a common key meet in exactly one comparison.  It is named
    by two neighbourhoods, ``low`` and ``high``, and a chunk of each;
    ``first`` tells on which side the set stands.
    """
    keyed = sketches.select("node", F.explode("keys").alias("key"))
    by_key, by_node = Window.partitionBy("key"), Window.partitionBy("node")
    shared = keyed.withColumns({"_least": F.min("node").over(by_key), "_most": F.max("node").over(by_key)}).where("_least < _most")
    placed = shared.select("node", "key", F.min("_least").over(by_node).alias("own"))
    met = placed.withColumn("_all", F.collect_set("own").over(by_key)).withColumn("other", F.explode("_all"))
    sides = met.select("node", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).distinct()

    pair = Window.partitionBy("low", "high")
    chunks = lambda side: F.ceil(F.count(F.when(F.col("own") == F.col(side), 1)).over(pair) / CHUNK).cast("int")
    counted = sides.withColumns({"_low": chunks("low"), "_high": chunks("high"), "first": F.col("own") == F.col("low")})
    chunk = F.pmod(F.xxhash64("node"), F.when(F.col("first"), F.col("_low")).otherwise(F.col("_high"))).cast("int")
    facing = F.sequence(F.lit(0), F.when(F.col("first"), F.col("_high")).otherwise(F.col("_low")) - 1)
    dealt = counted.withColumn("_chunk", chunk).withColumn("_facing", F.explode(facing))
    within = F.col("low") == F.col("high")
    one = F.when(within, F.least("_chunk", "_facing")).when(F.col("first"), F.col("_chunk")).otherwise(F.col("_facing"))
    two = F.when(within, F.greatest("_chunk", "_facing")).when(F.col("first"), F.col("_facing")).otherwise(F.col("_chunk"))
    first = F.when(within, F.col("_chunk") == one).otherwise(F.col("first"))
    cell = F.struct("low", "high", one.alias("one"), two.alias("two"), first.alias("first"))
    return dealt.groupBy("node").agg(F.collect_list(cell).alias("cells"))


def compare(sets: list[np.ndarray], first: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the lowest index it is linked to, directly or not, and its number of links.

    With ``across``, only links between the sets marked ``first`` and the
    others are counted.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, texts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = texts[column] > 1
    owner, column = owner[shared], (np.cumsum(texts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        own = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        block = np.zeros((len(sets), COLUMNS), np.float32)
        block[owner[own], column[own] - start] = 1
        common += block @ block.T
    linked = 100 * common >= PERCENT * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label[None, :], len(sets)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            break
        label = lower
    counted = linked & (first[:, None] != first[None, :]) if across else linked
    return label, counted.sum(axis=1) - counted.diagonal()


def exact_links(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """``node``, ``label`` (a node it is linked to, or itself) and ``links``, from each comparison.

    ``candidates`` has ``doc_id`` (one document for each set), ``node`` and ``cells``.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary")).join(candidates, "doc_id").select("node", "cells", "text")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingle_set(t.as_py()).tobytes() for t in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], sets], names=["node", "cells", "shingles"])

    cells = candidates.schema["cells"].dataType.simpleString()
    sets = texts.mapInArrow(gather, f"node long, cells {cells}, shingles binary")
    dealt = sets.select("node", "shingles", F.inline("cells"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        low, high, one, two = rows[["low", "high", "one", "two"]].iloc[0]
        label, links = compare(found, rows["first"].to_numpy(), (low, one) != (high, two))
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "label": nodes[label], "links": links})

    return dealt.groupBy("low", "high", "one", "two").applyInPandas(link, "node long, label long, links long")


def similar_documents(documents: DataFrame) -> DataFrame:
    """Every document with the class of documents it is linked to.

    Two documents link when the distinct five-word shingles of their whole
    texts have a Jaccard similarity of ``PERCENT`` / 100 or more; words are
    parted by ASCII white space and A-Z count as a-z.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable by
    links, its own included) and ``n_links`` (other shingle sets linked to
    its own; copies are one set).  Null texts and texts without words have
    no shingles and link to nothing.  ``doc_id`` must be unique; other
    columns are ignored.
    """
    sketches = materialize(sketched(documents))
    first = sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    links = materialize(exact_links(documents, first.join(comparisons(sketches), "node")))
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("label").alias("b")))
    classes = classes.join(links.groupBy("node").agg(F.sum("links").alias("n_links")), "node")
    known = sketches.select("doc_id", "n_shingles", "node").join(classes, "node", "left")
    known = known.withColumn("_class", F.coalesce("component", "node"))
    least = known.where("_class is not null").groupBy("_class").agg(F.min("doc_id").alias("_least"))
    return known.join(least, "_class", "left").select(
        "doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
