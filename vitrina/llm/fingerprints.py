"""Document fingerprints by consistent weighted sampling.

A document is a bag of five-word shingles, each weighted by how often it
occurs.  In each of ``ROUNDS`` rounds every weighted shingle draws two gamma
variables and a uniform one from its hash and falls into one of ``BINS``
bins; a bin keeps the shingle with the smallest resulting value, together
with its quantised weight.  Two documents keep the same sample with a
probability equal to the generalised Jaccard similarity of their bags: the
sum of the smaller weights divided by the sum of the larger ones.  With
bins, a fingerprint of ``ROUNDS * BINS`` samples takes only ``ROUNDS`` draws
a shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import materialize

SHINGLE_WORDS = 5
ROUNDS = 4
BINS = 8
SAMPLES = ROUNDS * BINS
ROWS_PER_BLOCK = 500
LOW = 0x7FFFFFFF


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def shingles(words: Column) -> Column:
    """Hashes of all runs of five words, repeats included; of all words if there are fewer.

    ``words`` must be a stored column: an expression would be computed again for every run.
    """

    def shingle(word: Column, at: Column) -> Column:
        return F.xxhash64(word, *(F.get(words, at + i) for i in range(1, SHINGLE_WORDS)))

    return F.slice(F.transform(words, shingle), 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))


def sample(term: Column, weight: Column, number: Column) -> Column:
    """The term's value in one sample, with a hash of term and quantised weight in the low 31 bits.

    ``r`` and ``c`` follow Gamma(2, 1), each minus the logarithm of two
    uniform numbers; ``b`` is uniform.  The weight is rounded down to
    ``exp(r * (t - b))`` for a whole ``t``, and the value is
    ``c / exp(r * (t - b + 1))``, compared by its logarithm.
    """
    bits, more = F.xxhash64(term, number, F.lit(0)), F.xxhash64(term, number, F.lit(1))

    def uniform(word: Column, shift: int) -> Column:
        return (F.shiftrightunsigned(word, shift).bitwiseAND(F.lit(0x1FFFFF)) + F.lit(0.5)) / F.lit(2.0**21)

    r = -F.log(uniform(bits, 0) * uniform(bits, 21))
    c = -F.log(uniform(bits, 42) * uniform(more, 0))
    b = uniform(more, 21)
    t = F.floor(F.log(weight) / r + b)
    value = F.log(c) - r * (t - b + 1)
    # The logarithm lies between -128 and 128; shifted and scaled, it orders as a positive integer.
    ordered = F.shiftleft(((value + 128) * F.lit(2.0**23)).cast("long"), 32)
    return ordered.bitwiseOR(F.xxhash64(term, t).bitwiseAND(F.lit(LOW)))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples among the bins that hold one in either fingerprint; 1 if none does."""
    pairs = F.filter(F.arrays_zip(one.alias("x"), other.alias("y")), lambda p: (p["x"] != 0) | (p["y"] != 0))
    equal = F.filter(pairs, lambda p: p["x"] == p["y"])
    return F.when(F.size(pairs) == 0, 1.0).otherwise(F.size(equal) / F.size(pairs))


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``next_id``, ``next_text``: each document and the next lower ``doc_id``.

    After the lowest comes the highest.  Documents are sorted in blocks of
    neighbouring ids; the last of a block takes the head of the next one.
    """
    own = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    count, low, high = own.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    width = min(max(1, ((high or 0) - (low or 0) + 1) * ROWS_PER_BLOCK // max(1, count)), 2**63 - 1)
    # Whole-number division keeps the order of ids exactly, however far apart they are.
    blocks = own.withColumn("_block", F.expr(f"doc_id div {width}L"))
    heads = blocks.groupBy("_block").agg(F.max(F.struct("doc_id", "text")).alias("_head"))
    # The blocks are few: one row for ROWS_PER_BLOCK documents, without the texts.
    lower = heads.select(
        "_block", F.lag("_block").over(Window.orderBy("_block")).alias("_below"), F.max("_block").over(Window.orderBy(F.lit(0))).alias("_top")
    ).select("_block", F.coalesce("_below", "_top").alias("_below"))
    heads = lower.join(heads.withColumnRenamed("_block", "_below"), "_below").select("_block", "_head")
    down = Window.partitionBy("_block").orderBy(F.desc("doc_id"), F.desc("text"))
    following = F.coalesce(F.lead(F.struct("doc_id", "text")).over(down), F.col("_head"))
    return (
        blocks.join(heads.hint("shuffle_hash"), "_block")
        .withColumn("_next", following)
        .select("_block", "doc_id", "text", F.col("_next.doc_id").alias("next_id"), F.col("_next.text").alias("next_text"))
    )


def fingerprints(texts: DataFrame, keys: list[str], variants: list[str]) -> DataFrame:
    """One row for each value of ``keys`` with an array of samples for each text column in ``variants``.

    Rows with equal ``keys`` must lie in one partition already for this to
    run without a shuffle.  A text without words has only zeros.
    """

    def marked(text: str, variant: int) -> Column:
        return F.transform(shingles(F.col(text)), lambda h: F.struct(h.alias("term"), F.lit(variant).alias("variant")))

    marks = [marked(v, i) for i, v in enumerate(variants)]
    words = texts.select(*keys, *(words_of(F.col(v)).alias(v) for v in variants))
    found = words.select(*keys, F.explode_outer(F.concat(*marks)).alias("_s")).select(*keys, "_s.*")
    counted = found.groupBy(*keys, "term").agg(
        *(F.count(F.when(F.col("variant") == i, 1)).alias(f"_w{i}") for i in range(len(variants)))
    )
    # A shingle with the same weight in several texts is sampled once for all of them.
    weights = F.array(*(F.col(f"_w{i}") for i in range(len(variants))))
    weighted = counted.select(*keys, "term", weights.alias("_weights"), F.explode(F.array_distinct(weights)).alias("weight"))
    weighted = weighted.where("weight > 0 or term is null").select(
        *keys, "term", "weight", *((F.col("_weights")[i] == F.col("weight")).alias(f"_in{i}") for i in range(len(variants)))
    )
    # A row for each round keeps the generated code small enough for the JVM to compile.
    turns = weighted.withColumn("_round", F.explode(F.sequence(F.lit(0), F.lit(ROUNDS - 1))))
    own_bin = F.pmod(F.xxhash64("term", "_round", F.lit(2)), F.lit(BINS)).cast("int")
    drawn = turns.withColumns(
        {"_k": F.col("_round") * BINS + own_bin, "_value": sample(F.col("term"), F.col("weight"), F.col("_round"))}
    )
    least = drawn.groupBy(*keys, "_k").agg(
        *(F.min(F.when(F.col(f"_in{i}"), F.col("_value"))).alias(v) for i, v in enumerate(variants))
    )
    low = [F.coalesce(F.col(v).bitwiseAND(F.lit(LOW)), F.lit(0)).cast("int").alias(v) for v in variants]
    samples = least.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_k", F.struct(*low)))).alias("_all"))
    slots = F.sequence(F.lit(0), F.lit(SAMPLES - 1))

    def filled(name: str) -> Column:
        return F.transform(slots, lambda k: F.coalesce(F.try_element_at("_all", k)[name], F.lit(0)))

    return samples.select(*keys, *(filled(v).alias(v) for v in variants))


def hexadecimal(samples: Column) -> Column:
    return F.array_join(F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of a copy whose last third comes from the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (eight hexadecimal digits a sample), and the
    likeness of the fingerprint to that of the edited copy
    (``near_edited``) and of the next document (``near_next``).  The next
    document is the one with the next lower ``doc_id``; after the lowest
    comes the highest.  A null text counts as empty, and texts without
    words are alike; ``doc_id`` must be unique.  Other columns are ignored.
    """
    chars = F.length("text")
    third = F.floor(chars / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), chars - third), F.substring(F.col("next_text"), F.lit(1), third))
    texts = with_next(documents).withColumn("edited", edited)
    keys = ["_block", "doc_id"]
    facts = texts.select(*keys, "next_id", chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    done = materialize(fingerprints(texts, keys, ["text", "edited"]).join(facts, keys).drop("_block"))
    following = done.select(F.col("doc_id").alias("next_id"), F.col("text").alias("_next"))
    return done.join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        hexadecimal(F.col("text")).alias("fingerprint"),
        hexadecimal(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("_next")).alias("near_next"),
    )
