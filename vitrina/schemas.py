"""Declared schemas of the product table and the published index."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PRODUCT_COLUMNS = (
    "sku_id",
    "category",
    "raw_title",
    "description",
    "brand",
    "price",
    "rating",
    "feedbacks",
    "colors",
)

PRODUCTS = StructType(
    [
        StructField("sku_id", LongType()),
        StructField("category", StringType()),
        StructField("raw_title", StringType()),
        StructField("description", StringType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("rating", DoubleType()),
        StructField("feedbacks", LongType()),
        StructField("colors", StringType()),
    ]
)

PRODUCT_LINES = StructType(
    [
        StructField("shard", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

CLUSTERED_PRODUCTS = StructType(
    [
        StructField("sku_id", LongType()),
        StructField("category", StringType()),
        StructField("raw_title", StringType()),
        StructField("cluster_id", IntegerType()),
    ]
)

CLUSTER_KEYWORDS = StructType(
    [
        StructField("cluster_id", IntegerType()),
        StructField("cluster_keywords", ArrayType(StringType())),
    ]
)

CATEGORY_KEYWORDS = StructType(
    [
        StructField("category", StringType()),
        StructField("top_keywords", ArrayType(StringType())),
        StructField("total_keyword_count", LongType()),
        StructField("product_count", LongType()),
    ]
)

QUERIES = StructType(
    [
        StructField("query_id", LongType()),
        StructField("query", StringType()),
    ]
)

RECOMMENDATIONS = StructType(
    [
        StructField("query_id", LongType()),
        StructField("query", StringType()),
        StructField("category", StringType()),
        StructField("product_count", LongType()),
        StructField("cluster_id", IntegerType()),
        StructField("category_keywords", ArrayType(StringType())),
        StructField("cluster_keywords", ArrayType(StringType())),
        StructField("seo_title", StringType()),
        StructField("seo_description", StringType()),
    ]
)
