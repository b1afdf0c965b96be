"""Categories learnt from categorised products and suggested for others.

A naive Bayes model over the words of the title.  Its parameters are counts,
so the same products give the same model in any partitioning.  Besides each
word it sees the word's beginning, which most inflected forms share, and
pairs of near words, since many category names are a noun with a qualifier.
Descriptions name many other things; they only speak where the title has no
words.

The model holds one weight for each category and hash bucket; with the
default buckets a thousand categories take 130 MB.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.text import normalized_words

BUCKETS = 1 << 14
#: Letters at the beginning of a word that its inflected forms usually share.
STEM_LETTERS = 5


def _pairs(words: Column, distance: int) -> Column:
    """Every word joined with the one ``distance`` places on."""
    starts = F.transform(words, lambda word, i: F.concat(word, F.lit("+"), F.get(words, i + distance)))
    return F.filter(starts, lambda pair: pair.isNotNull())


def model_words() -> Column:
    """What the model sees of a product's ``raw_title`` and ``description``."""
    title = normalized_words("raw_title")
    stems = F.transform(title, lambda word: F.substring(word, 1, STEM_LETTERS))
    marked = F.transform(stems, lambda stem: F.concat(stem, F.lit("-")))
    described = F.when(F.size(title) == 0, normalized_words("description")).otherwise(F.array().cast("array<string>"))
    return F.concat(title, marked, _pairs(stems, 1), _pairs(stems, 2), described)


def fit_categories(products: DataFrame, buckets: int = BUCKETS) -> PipelineModel | None:
    """A model that adds ``suggested`` to rows with ``words``; None without products.

    ``products`` has ``category``, ``raw_title`` and ``description``; its
    rows all have a category.  The most frequent category is suggested where
    words say nothing.
    """
    words = products.select("category", model_words().alias("words"))
    if words.isEmpty():
        return None
    hashing = HashingTF(inputCol="words", outputCol="tf", numFeatures=buckets, binary=True)
    labels = StringIndexer(inputCol="category", outputCol="label").fit(words)
    bayes = NaiveBayes(featuresCol="tf", predictionCol="label_index", smoothing=0.1).fit(labels.transform(hashing.transform(words)))
    name = IndexToString(inputCol="label_index", outputCol="suggested", labels=labels.labels)
    drop = SQLTransformer(statement="SELECT * EXCEPT (words, tf, rawPrediction, probability, label_index) FROM __THIS__")
    return PipelineModel(stages=[hashing, bayes, name, drop])


def suggest_categories(model: PipelineModel | None, products: DataFrame) -> DataFrame:
    """``products`` with the ``suggested`` category of each; NULL without a model."""
    if model is None:
        return products.withColumn("suggested", F.lit(None).cast("string"))
    return model.transform(products.withColumn("words", model_words()))


def fill_categories(products: DataFrame, held_out: Column) -> tuple[DataFrame, PipelineModel | None]:
    """Suggestions for products without a category and for those that measure the model.

    Learns from the rows of ``products`` that have a category (neither NULL
    nor '') and are not ``held_out``.  Returns one row for each different
    ``sku_id, raw_title, category`` of the others, with ``suggested``, and
    the model.  A held-out row's own category is never used.
    """
    rows = products.withColumn("category", F.nullif("category", F.lit("")))
    learnt = F.col("category").isNotNull() & ~F.coalesce(held_out, F.lit(False))
    model = fit_categories(rows.where(learnt))
    others = rows.where(~learnt)
    # Rows of one item and title get one suggestion, whatever their categories and descriptions.
    texts = others.groupBy("sku_id", "raw_title").agg(F.min("description").alias("description"))
    suggested = suggest_categories(model, texts).alias("s")
    wanted = others.select("sku_id", "raw_title", "category").distinct().alias("w")
    same = F.col("w.sku_id").eqNullSafe(F.col("s.sku_id")) & F.col("w.raw_title").eqNullSafe(F.col("s.raw_title"))
    return wanted.join(suggested, same).select("w.*", "suggested"), model


def share_right(suggestions: DataFrame) -> float | None:
    """Share of rows with a category whose suggestion is that category; None without such rows."""
    right = (F.col("suggested") == F.col("category")).cast("int")
    return suggestions.where("category is not null").agg(F.avg(F.coalesce(right, F.lit(0)))).first()[0]
