"""vitrina: product-catalog keyword analytics and SEO text generation on Spark.

The package ingests JSON-lines catalog dumps into a product table,
deduplicates products, extracts keywords, clusters products with TF-IDF
and k-means, publishes per-category and per-cluster keyword indexes, and
recommends a category, a cluster, keywords and SEO texts for whole tables
of search phrases.  Every operator takes and returns DataFrames and never
creates a session.
"""

__version__ = "0.1.0"
