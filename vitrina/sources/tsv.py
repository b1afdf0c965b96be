"""The product table as tab-separated UTF-8 text.

Every written part file starts with a header of the nine column names,
so each file is readable on its own and appending adds files without
touching earlier ones.  Fields holding a tab, a quote or a line break are
quoted, with inner quotes doubled, and the reader uses the same
convention, so quotes in titles survive a round trip.  Empty strings are
written as empty fields and read back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrina.schemas import PRODUCT_COLUMNS, PRODUCTS

_OPTIONS = {
    "sep": "\t", "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_tsv(df: DataFrame, path: str, append: bool = False) -> None:
    """Write any table as tab-separated text with a header in every file.

    NULL and '' are both written as an empty field and read back as NULL.
    """
    writer = df.write.mode("append" if append else "overwrite").options(**_OPTIONS)
    writer.option("nullValue", "").option("emptyValue", "").csv(path)


def write_products_tsv(df: DataFrame, path: str, append: bool = False) -> None:
    """Write the nine product columns; overwrite the folder, or add files to it."""
    write_tsv(df.select(*PRODUCT_COLUMNS), path, append)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read tab-separated files written by :func:`write_tsv` with a declared schema."""
    return read_products_tsv(spark, path, schema)


def read_products_tsv(spark: SparkSession, path: str, schema: StructType | None = PRODUCTS) -> DataFrame:
    """Read the written files back; with ``schema=None`` the types are inferred."""
    reader = spark.read.options(**_OPTIONS).option("multiLine", "true").option("mode", "PERMISSIVE")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
