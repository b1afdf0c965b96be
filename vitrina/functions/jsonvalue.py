"""Column expressions over JSON values held as variants.

Raw records are decoded into one variant per key.  These helpers give
the value's JSON type and its truthiness in the sense of the dump's
producer: a missing key, null, false, 0, '', [] and {} are falsy;
everything else, NaN included, is truthy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def json_type(v: Column) -> Column:
    """'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN', 'ARRAY<..>', 'OBJECT<..>', 'VOID'."""
    return F.schema_of_variant(v)


def is_null_value(v: Column) -> Column:
    """The key is present and holds JSON null."""
    return v.isNotNull() & F.is_variant_null(v)


def is_number(v: Column, t: Column | None = None) -> Column:
    t = json_type(v) if t is None else t
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def is_string(v: Column) -> Column:
    return json_type(v) == "STRING"


def is_array(v: Column) -> Column:
    return json_type(v).startswith("ARRAY")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def truthy(v: Column, t: Column | None = None) -> Column:
    """Truthiness of a decoded value; a missing key (SQL NULL) is falsy.

    ``t`` is the value's JSON type when already computed.
    """
    t = json_type(v) if t is None else t
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(t == "BOOLEAN", F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False)))
        .when(t == "STRING", as_string(v) != "")
        .when(t.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(t.startswith("OBJECT"), t != "OBJECT<>")
        .otherwise(F.coalesce(as_double(v) != 0, F.lit(True)))
    )


def display_text(v: Column, t: Column | None = None) -> Column:
    """Text of a value: strings as they are, booleans as True/False, others as JSON."""
    t = json_type(v) if t is None else t
    return (
        F.when(t == "STRING", as_string(v))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .otherwise(F.to_json(v))
    )
