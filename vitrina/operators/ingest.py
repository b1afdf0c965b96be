"""Ingest of JSON-lines catalog dumps into the nine-column product table.

Input is a DataFrame of raw lines ``shard, line_no, line`` (see
:mod:`vitrina.sources.raw_lines`).  A line is accepted when it is exactly
one JSON object, allowing surrounding whitespace, ``NaN`` and repeated
keys (the last one wins); when ``price_u`` is absent, falsy or a number;
and when ``colors`` is not a list holding a non-string.  Rejected lines
are dropped without stopping the job and can be listed with their reason.

Decoding uses Spark's JSON reader three times per line, all in the JVM:

* the line wrapped as ``[line]`` must parse as an array of one value;
* the line wrapped as ``{"v":line}`` must parse without error.

Spark's reader stops at the end of the first value and ignores what
follows, so each wrap alone lets some trailing text through (a trailing
``]`` closes the array early, a trailing ``}`` the object); trailing text
that passes one wrap breaks the other, so together they accept exactly
one JSON value.  The third parse reads the wanted keys of the object as
variants, which keep JSON types (so a string "100" is not a number) and
tell an absent key from an explicit null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from vitrina.functions import jsonvalue as jv
from vitrina.functions.text import replace_controls, strip_ws

KEYS = (
    "nm_id", "id", "subj_name", "subjectName", "imt_name", "name",
    "description", "brand_name", "brand", "price_u", "rating", "feedbacks", "colors",
)
RECORD = StructType([StructField(k, VariantType()) for k in KEYS])
_CHECK = StructType([StructField("_corrupt_record", StringType())])
# Python-compatible JSON: no single quotes, unquoted names, comments or
# leading zeros; NaN and Infinity allowed.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
BAD_PRICE = "bad_price"
BAD_COLORS = "bad_colors"


def _one_json_value(line: Column) -> Column:
    as_array = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>", JSON_OPTIONS)
    as_member = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), _CHECK, JSON_OPTIONS)
    one_value = (F.size(as_array) == 1) & as_member["_corrupt_record"].isNull()
    return F.coalesce(one_value & ~_foreign_infinity(line), F.lit(False))


def _foreign_infinity(line: Column) -> Column:
    """Whether infinity is spelt, outside strings, as Spark's reader takes it but JSON producers don't write it."""

    def spelt(text: Column) -> Column:
        return text.contains("INF") | text.contains("+Infinity")

    outside = F.regexp_replace(F.regexp_replace(line, r"\\.", ""), '"[^"]*"', "")
    return F.when(spelt(line), spelt(outside)).otherwise(F.lit(False))


def _v(key: str) -> Column:
    return F.col(f"rec.{key}")


def _t(key: str) -> Column:
    return F.col(f"_t_{key}")


def _ok(key: str) -> Column:
    return F.col(f"_ok_{key}")


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over the session's parallelism when the scan has fewer splits.

    Decoding is CPU-bound; a dump of a few large unsplittable shards would
    otherwise leave most cores idle.  Inputs with enough splits, and
    streams, are left as they are, so a large dump is not shuffled.
    """
    if lines.isStreaming:
        return lines
    target = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(target) if lines.rdd.getNumPartitions() < target else lines


def decode_records(lines: DataFrame, col: str = "line", observation: Observation | None = None) -> DataFrame:
    """Add ``rec`` (the wanted keys as variants), their JSON types and truthiness, and ``reason``.

    Each stage is its own projection, so a key's JSON type and truthiness
    are computed once per row and then referenced, rather than re-derived
    inside every expression that needs them.  ``observation``, when
    given, receives the ``lines`` and ``accepted`` counts of the run.
    """
    # In nested values, too, a repeated key keeps its last value.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col(col)
    checked = lines.select("*", _one_json_value(line).alias("_valid"))
    is_object = F.col("_valid") & line.rlike("^[ \\t\\n\\r]*\\{")
    parsed = checked.select("*", F.when(is_object, F.from_json(line, RECORD, JSON_OPTIONS)).alias("rec"))
    typed = parsed.select("*", *[jv.json_type(_v(k)).alias(f"_t_{k}") for k in KEYS])
    flagged = typed.select("*", *[jv.truthy(_v(k), _t(k)).alias(f"_ok_{k}") for k in KEYS])
    price_is_number = jv.is_number(_v("price_u"), _t("price_u")) | (_t("price_u") == "BOOLEAN")
    elements = F.try_variant_get(_v("colors"), "$", "array<variant>")
    colors_are_strings = F.forall(elements, lambda e: jv.is_string(e))
    reason = (
        F.when(~F.col("_valid"), F.lit(INVALID_JSON))
        .when(F.col("rec").isNull(), F.lit(NOT_OBJECT))
        .when(_ok("price_u") & ~price_is_number, F.lit(BAD_PRICE))
        .when(_t("colors").startswith("ARRAY") & ~colors_are_strings, F.lit(BAD_COLORS))
    )
    decoded = flagged.withColumn("reason", reason)
    # Counting lines and accepted lines here also keeps the optimizer from
    # pushing the accepted-line filter below this point, which would copy
    # the JSON parse into the filter condition once per field.
    return decoded.observe(
        observation or f"ingest-{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("accepted"),
    )


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull())


def _text(key: str) -> Column:
    """Cleaned text of a key known to be truthy."""
    return strip_ws(replace_controls(jv.display_text(_v(key), _t(key))))


def clean_key(key: str) -> Column:
    """Falsy gives ''; otherwise LF, CR and tab become spaces and the ends are stripped."""
    return F.when(_ok(key), _text(key)).otherwise(F.lit(""))


def clean_alias(first: str, second: str) -> Column:
    """Cleaned text of the first truthy of two keys ('' when neither is)."""
    return F.when(_ok(first), _text(first)).when(_ok(second), _text(second)).otherwise(F.lit(""))


ALIASES = {
    "sku_id": ("nm_id", "id"),
    "category": ("subj_name", "subjectName"),
    "raw_title": ("imt_name", "name"),
    "brand": ("brand_name", "brand"),
}


#: A cast alone would also read "12d" and "0x1p3", which are numbers in Java source only.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$|^NaN$"


def _numeric_text(v: Column, t: Column) -> Column:
    text = F.when(t == "STRING", jv.as_string(v))
    return F.when(text.rlike(NUMBER), text)


def _integer(v: Column, t: Column) -> Column:
    """A whole number from a number or numeric string; NULL otherwise."""
    text = _numeric_text(v, t)
    from_text = F.coalesce(text.try_cast("long"), text.try_cast("double").try_cast("long"))
    from_number = F.when(jv.is_number(v, t), F.coalesce(F.try_variant_get(v, "$", "bigint"), jv.as_double(v).try_cast("long")))
    return F.coalesce(from_number, from_text)


def _real(v: Column, t: Column) -> Column:
    """A double from a number or numeric string; NaN stays NaN; NULL otherwise."""
    return F.coalesce(F.when(jv.is_number(v, t), jv.as_double(v)), _numeric_text(v, t).try_cast("double"))


def resolve_aliases(decoded: DataFrame) -> DataFrame:
    """``shard, line_no, sku_id, category, raw_title, brand`` of accepted records.

    Each field takes the first truthy of its alias keys; the text fields
    are cleaned, and ``sku_id`` falls back to ``id`` as given.
    """
    return accepted(decoded).select(
        "shard",
        "line_no",
        sku_id(),
        clean_alias(*ALIASES["category"]).alias("category"),
        clean_alias(*ALIASES["raw_title"]).alias("raw_title"),
        clean_alias(*ALIASES["brand"]).alias("brand"),
    )


def sku_id() -> Column:
    """``nm_id`` when truthy, else ``id`` as given (0 stays 0, absent or null is NULL)."""
    first, second = ALIASES["sku_id"]
    chosen = F.when(_ok(first), _integer(_v(first), _t(first))).otherwise(_integer(_v(second), _t(second)))
    return chosen.alias("sku_id")


def convert_price(divisor: int = 100) -> Column:
    """price_u / divisor when truthy (true counts as 1), else 0.0."""
    value = F.when(_t("price_u") == "BOOLEAN", F.lit(1.0)).otherwise(jv.as_double(_v("price_u")))
    return F.when(_ok("price_u"), value / F.lit(float(divisor))).otherwise(F.lit(0.0)).alias("price")


def default_metric(key: str, integral: bool) -> Column:
    """0 when the key is absent, NULL when it holds null, else the value."""
    v, t = _v(key), _t(key)
    value = _integer(v, t) if integral else _real(v, t)
    zero = F.lit(0).cast("long") if integral else F.lit(0.0)
    out = F.when(v.isNull(), zero).when(F.is_variant_null(v), F.lit(None)).otherwise(value)
    return out.cast("long" if integral else "double").alias(key)


def flatten_colors(sep: str = ", ") -> Column:
    """A list of strings joined with ``sep`` and cleaned; anything else gives ''."""
    joined = F.array_join(F.try_variant_get(_v("colors"), "$", "array<string>"), sep)
    cleaned = strip_ws(replace_controls(F.coalesce(joined, F.lit(""))))
    return F.when(_t("colors").startswith("ARRAY"), cleaned).otherwise(F.lit("")).alias("colors")


def product_columns() -> list[Column]:
    """The nine product columns from a decoded, accepted record."""
    return [
        sku_id(),
        clean_alias(*ALIASES["category"]).alias("category"),
        clean_alias(*ALIASES["raw_title"]).alias("raw_title"),
        clean_key("description").alias("description"),
        clean_alias(*ALIASES["brand"]).alias("brand"),
        convert_price(),
        default_metric("rating", integral=False),
        default_metric("feedbacks", integral=True),
        flatten_colors(),
    ]


def ingest_records(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Accepted lines as ``shard, line_no`` plus the nine product columns."""
    return accepted(decode_records(spread(lines), observation=observation)).select("shard", "line_no", *product_columns())


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines: ``shard, line_no, line, reason``."""
    decoded = decode_records(spread(lines))
    return decoded.filter(F.col("reason").isNotNull()).select("shard", "line_no", "line", "reason")


def ingest_summary(lines: DataFrame) -> DataFrame:
    """Per shard: ``lines, accepted, rejected, items`` (distinct non-null sku_id accepted)."""
    decoded = decode_records(spread(lines))
    ok = F.col("reason").isNull()
    ids = F.when(ok, sku_id())
    return decoded.groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, F.lit(1))).alias("accepted"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        F.countDistinct(ids).alias("items"),
    )


def rejections_by_reason(lines: DataFrame) -> DataFrame:
    """``shard, reason, lines``: rejected lines counted per shard and reason."""
    return quarantine(lines).groupBy("shard", "reason").agg(F.count(F.lit(1)).alias("lines"))


def empty_as_null(products: DataFrame, cols: tuple[str, ...] = ("category", "raw_title", "description", "brand", "colors")) -> DataFrame:
    """Read '' as NULL, as a reload of the written text table would."""
    return products.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in cols else F.col(c) for c in products.columns])


def _accepted_keys(lines: DataFrame) -> DataFrame:
    return accepted(decode_records(spread(lines))).select("shard", "line_no")


def first_accepted_cutoff(lines: DataFrame, n: int, bucket: int = 1 << 16) -> tuple[str, int] | None:
    """(shard, line_no) of the n-th accepted line in file order, or None if fewer.

    Shards are visited in name order in growing batches (1, 2, 4, ...), and
    only their lines are decoded, so decoding stops once n accepted lines
    are counted.  Inside the shard that holds the n-th line, accepted lines
    are counted per block of ``bucket`` line numbers to find the block, and
    only that block's line numbers are ranked.  Every collected table is
    bounded: one row per shard, per block, or per line of one block.
    """
    if n <= 0:
        raise ValueError("the limit must be a positive number of records")
    shards = [r.shard for r in lines.select("shard").distinct().orderBy("shard").collect()]
    seen, start, size = 0, 0, 1
    while start < len(shards):
        batch = shards[start : start + size]
        counts = {
            r.shard: r["count"]
            for r in _accepted_keys(lines.filter(F.col("shard").isin(batch))).groupBy("shard").count().collect()
        }
        for shard in batch:
            here = counts.get(shard, 0)
            if seen + here >= n:
                return shard, _nth_line(lines.filter(F.col("shard") == shard), n - seen, bucket)
            seen += here
        start, size = start + size, size * 2
    return None


def _nth_line(shard_lines: DataFrame, k: int, bucket: int) -> int:
    keys = _accepted_keys(shard_lines)
    blocks = keys.groupBy(F.floor(F.col("line_no") / bucket).alias("b")).count().orderBy("b").collect()
    for row in blocks:
        if k <= row["count"]:
            in_block = keys.filter(F.floor(F.col("line_no") / bucket) == row.b)
            return in_block.orderBy("line_no").limit(k).agg(F.max("line_no")).first()[0]
        k -= row["count"]
    raise AssertionError("block counts disagree with the shard count")


def limit_records(lines: DataFrame, n: int) -> DataFrame:
    """The lines up to and including the n-th accepted one in (shard, line_no) order.

    Rejected lines do not count toward n.  The cut is a filter on the raw
    ``shard`` and ``line_no`` columns, which reaches the scan.
    """
    cutoff = first_accepted_cutoff(lines, n)
    if cutoff is None:
        return lines
    shard, line_no = cutoff
    return lines.filter((F.col("shard") < shard) | ((F.col("shard") == shard) & (F.col("line_no") <= line_no)))
