"""Categories suggested for products that have none."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from vitrina import jobs
from vitrina.operators.category_model import fill_categories, share_right, suggest_categories
from vitrina.schemas import PRODUCTS


def fifth():
    return F.col("sku_id") % 5 == 0


def rows(suggestions):
    return {(r.sku_id, r.raw_title, r.category): r.suggested for r in suggestions.collect()}


def test_every_other_product_gets_one_suggestion(spark, odd):
    catalog = spark.read.parquet(f"{odd}/catalog.parquet")
    known = F.col("category").isNotNull() & (F.col("category") != "")
    learnt = known & ~F.coalesce(fifth(), F.lit(False))
    expected = {(r[0], r[1], r[2] or None) for r in catalog.where(~learnt).select("sku_id", "raw_title", "category").collect()}
    categories = {r.category for r in catalog.where(learnt).select("category").collect()}
    suggestions = fill_categories(catalog, fifth())[0]
    found = rows(suggestions)
    assert found.keys() == expected and suggestions.count() == len(expected)
    assert set(found.values()) <= categories
    # Neither the layout nor the held-out rows' own categories matter.
    moved = catalog.withColumn("category", F.when(fifth() & known, "other").otherwise(F.col("category"))).repartition(7, "brand")
    again = rows(fill_categories(moved, fifth())[0])
    assert {k[:2]: v for k, v in again.items()} == {k[:2]: v for k, v in found.items()}


def test_most_held_out_products_get_their_category(spark, data_root, tmp_out):
    folder = os.path.join(data_root, "sf0.1")
    found = jobs.fill_missing_categories(spark, folder, model_path=tmp_out)
    assert share_right(found) > 0.65
    product = found.where("raw_title is not null").first()
    table = spark.createDataFrame([(product.raw_title, None)], "raw_title string, description string")
    assert suggest_categories(PipelineModel.load(tmp_out), table).first().suggested == product.suggested


def test_nothing_to_learn_from(spark):
    products = spark.createDataFrame([(5, "a", "x"), (1, "", "y"), (1, None, "y")], "sku_id long, category string, raw_title string")
    found, model = fill_categories(products.withColumn("description", F.lit(None).cast("string")), fifth())
    assert model is None and rows(found) == {(5, "x", "a"): None, (1, "y", None): None} and found.count() == 2
    assert fill_categories(spark.createDataFrame([], PRODUCTS), fifth())[0].count() == 0
