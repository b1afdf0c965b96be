"""Encode texts with the pieces of a SentencePiece model, and decode them.

Texts are dealt to blocks of bounded size.  The distinct words of all
blocks are encoded once: a word's substrings that are pieces form a lattice
from its first letter to its last, and the path with the highest sum of
scores gives its ids.  They go back to the blocks that have the word, where
the ids of whole texts are put together.  Letters that no piece holds are
written as bytes, so every text comes back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Longer runs without a space are encoded in parts of this many letters.
WORD_LETTERS = 4_000
SPACE = "▁"
WORDS = re.compile(rf" *[^ ]{{1,{WORD_LETTERS}}}| +")
PATH = "struct<score: double, ids: array<int>>"
#: Text in one block, and text whose distinct words one task encodes, on average.
BLOCK_BYTES = 12 << 20
SLICE_BYTES = 2 << 20
#: Words of a block sent in one row.
WORDS_PER_ROW = 5_000


def piece_table(spark: SparkSession, model_path: str) -> DataFrame:
    """``piece``, ``id``, ``score`` and ``byte`` (its value for a byte piece, else null) of a model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    rows = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            rows.append((None, i, float(model.get_score(i)), int(piece[3:5], 16)))
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            rows.append((piece, i, float(model.get_score(i)), None))
    return spark.createDataFrame(rows, "piece string, id int, score double, byte int")


def words_of(text: str) -> list[str]:
    """The text in parts that each begin with the spaces before a word; a space leads the first."""
    words = text.split(" ")
    if "" in words or len(max(words, key=len)) > WORD_LETTERS:
        return WORDS.findall(f" {text}")
    return [f" {word}" for word in words]


def best_path(edges: Column, letters: Column, longest: int) -> Column:
    """Ids along the best path through ``edges`` (start, end, score, ids), letter by letter.

    No edge is longer than ``longest``, so only as many of the best paths
    are kept.  Of equal scores the highest ids win.
    """

    def step(paths: Column, end: Column) -> Column:
        def follow(e: Column) -> Column:
            before = F.get(paths, e["start"] - end + F.size(paths))
            return F.struct((before["score"] + e["score"]).alias("score"), F.concat(before["ids"], e["ids"]).alias("ids"))

        arriving = F.transform(F.filter(edges, lambda e: e["end"] == end), follow)
        recent = F.slice(paths, F.greatest(F.size(paths) - longest + 2, F.lit(1)), longest)
        return F.concat(recent, F.array(F.array_max(arriving))).cast(f"array<{PATH}>")

    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids"))).cast(f"array<{PATH}>")
    return F.element_at(F.aggregate(F.sequence(F.lit(1), letters), start, step), -1)["ids"]


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """The distinct rows of ``words`` with the ``ids`` of their ``word``.

    ``pieces`` has as many rows as the model has pieces and is sent to all tasks.
    """
    facts = pieces.agg(F.max(F.length("piece")), F.min("score")).first()
    longest, worst = facts[0] or 1, (facts[1] or 0.0) - 10.0
    by_byte = {r["byte"]: r["id"] for r in pieces.where("byte is not null").collect()}
    byte_ids = F.array(*(F.lit(by_byte.get(b, 0)) for b in range(256)))
    # A space is written as SPACE in the pieces; the sign itself is in none and goes as bytes.
    spelt = words.distinct().withColumns({"_text": F.translate("word", f" {SPACE}", f"{SPACE}\uffff"), "letters": F.length("word")})
    starts = spelt.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("letters") - 1)))
    most = F.least(F.lit(longest), F.col("letters") - F.col("start"))
    parts = starts.withColumn("_length", F.explode(F.sequence(F.lit(1), most)))
    parts = parts.withColumn("piece", F.substring(F.col("_text"), F.col("start") + 1, F.col("_length")))
    known = parts.join(F.broadcast(pieces.where("byte is null").select("piece", "id", "score")), "piece", "left")
    known = known.where("id is not null or _length = 1").withColumn("_own", F.substring("word", F.col("start") + 1, F.col("_length")))
    codes = F.transform(F.split(F.regexp_replace(F.hex(F.encode("_own", "UTF-8")), "(..)(?=.)", "$1 "), " "), lambda h: F.conv(h, 16, 10).cast("int"))
    spelling = F.transform(codes, lambda b: F.get(byte_ids, b))
    edge = F.struct(
        "start",
        (F.col("start") + F.col("_length")).alias("end"),
        F.coalesce("score", F.lit(worst) * F.octet_length("_own")).alias("score"),
        F.when(F.col("id").isNotNull(), F.array("id")).otherwise(spelling).alias("ids"),
    )
    lattice = known.groupBy(*words.columns, "letters").agg(F.collect_list(edge).alias("edges"))
    return lattice.select(*words.columns, best_path(F.col("edges"), F.col("letters"), longest).alias("ids"))


def words_of_blocks(texts: DataFrame) -> DataFrame:
    """``_block`` and ``word``: the distinct words of each block, whose texts lie in one partition."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[int, set[str]] = {}
        for batch in batches:
            for block, text in zip(batch["_block"].to_pylist(), batch["text"].to_pylist()):
                if text:
                    met.setdefault(block, set()).update(words_of(text))
        for block, words in met.items():
            ordered = sorted(words)
            for at in range(0, len(ordered), WORDS_PER_ROW):
                yield pa.RecordBatch.from_pylist([{"_block": block, "words": ordered[at : at + WORDS_PER_ROW]}])

    return texts.mapInArrow(collect, "_block long, words array<string>").select("_block", F.explode("words").alias("word"))


def join_ids(texts: pa.Table, words: pa.Table) -> pa.Table:
    """``doc_id`` and ``ids`` of the texts of one block, from the ids of its words."""
    lists = words["ids"].combine_chunks()
    raw = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32).tobytes()
    ends = (4 * np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))).tolist()
    ids_of = {word: raw[a:b] for word, a, b in zip(words["word"].to_pylist(), [0, *ends], ends)}
    found = [b"".join(map(ids_of.__getitem__, words_of(text))) if text else b"" for text in texts["text"].to_pylist()]
    offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)])
    ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
    return pa.table({"doc_id": texts["doc_id"], "ids": ids})


def encode(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; null and empty texts have no ids.

    Repeated rows are encoded alike.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // BLOCK_BYTES))
    # Both uses below read all columns, so Spark shuffles the texts once.
    dealt = texts.withColumn("_block", block).repartition("_block")
    words = words_of_blocks(dealt).repartition(1 + size // SLICE_BYTES, "word")
    coded = encode_words(words.groupBy("word").agg(F.collect_list("_block").alias("_blocks")), pieces)
    returned = coded.select(F.explode("_blocks").alias("_block"), "word", "ids")
    return dealt.groupBy("_block").cogroup(returned.groupBy("_block")).applyInArrow(join_ids, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """``encoded`` with the ``text`` that ``ids`` stand for; no ids give an empty text."""
    rows = pieces.select("id", "piece", "byte").collect()
    spelt: list[bytes] = [b""] * (1 + max((r.id for r in rows), default=0))
    for r in rows:
        spelt[r.id] = bytes([r.byte]) if r.byte is not None else r.piece.replace(SPACE, " ").encode()

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(spelt, pa.binary())
        for batch in batches:
            ids = batch["ids"]
            parts = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *pc.list_value_length(ids).to_pylist()]), pa.int32()), table.take(ids.flatten()))
            text = [joined[1:].decode() for joined in pc.binary_join(parts, b"").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.string())], names=[*batch.schema.names, "text"])

    encoded = encoded.drop("text")
    return encoded.mapInArrow(spell, StructType([*encoded.schema, StructField("text", StringType())]))
