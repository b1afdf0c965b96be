"""Corpus jobs as functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.alignment import align_tokens
from vitrina.llm.fingerprints import edited_fingerprints
from vitrina.llm.licenses import NOTICES, Notice, find_licenses
from vitrina.llm.packing import pack_pieces
from vitrina.llm.pieces import decode, encode, piece_table
from vitrina.llm.repeats import strip_repeats
from vitrina.llm.sharding import assign_shards
from vitrina.llm.similarity import similar_documents
from vitrina.llm.tokens import tokenize_pieces
from vitrina.llm.topk import top_k
from vitrina.llm.toxicity import learn_toxicity, score_toxicity
from vitrina.llm.url_filters import Rule
from vitrina.session import materialize

SHARDS = 40
SEQUENCE_TOKENS = 4096
END_ID = 1
NEIGHBOURS = 5
URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]

LICENSE_PHRASES = [
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shard sizes in bytes come out near equal."""
    placed = assign_shards(table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(documents: DataFrame) -> DataFrame:
    """Place of every piece of ``documents`` in sequences of ``SEQUENCE_TOKENS`` tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenize_pieces(documents, tokenizer, SEQUENCE_TOKENS, END_ID)
    digests = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(materialize(digests), SEQUENCE_TOKENS)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed, whole or in pieces, into as few sequences as possible."""
    return packed_sequences(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, folder, "embeddings").where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    best = top_k(vectors.where("id % 50 = 0"), vectors, NEIGHBOURS)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, checked against an edited copy and the next document."""
    return edited_fingerprints(table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt without the fifth of the labels that measures it."""
    documents, fold = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5
    model = learn_toxicity(documents, table(spark, folder, "labels"), fold != 0)
    return score_toxicity(documents, model).select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "whole", "peak"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document."""
    return similar_documents(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    return strip_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the digest of the text that they decode to."""
    pieces = piece_table(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode(table(spark, folder, "documents"), pieces)
    return decode(encoded, pieces).select("doc_id", "ids", F.sha2("text", 256).alias("decoded_sha256"))


def compare_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return align_tokens(table(spark, folder, "documents"), *(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in names))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names, and where the fixed phrases among its notices stand."""
    found = find_licenses(table(spark, folder, "documents"), LICENSE_PHRASES + NOTICES)
    phrases = F.filter("matches", lambda m: m["phrase"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches")["share"]), F.lit(0.0)).alias("score"),
    )
