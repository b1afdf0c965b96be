WITH
-- include: category_top
product_counts AS (
    SELECT category, count(*)::BIGINT AS product_count FROM products GROUP BY category
),
-- The category table scored against: the index built from the catalog.
category_source AS (
    SELECT t.category, t.top_keywords, t.total_keyword_count, c.product_count
    FROM category_top t JOIN product_counts c ON t.category = c.category
),
-- include: chosen
SELECT query_id, category, product_count, fallback FROM chosen_attrs
