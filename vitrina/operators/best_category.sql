WITH
-- include: published_categories
-- include: chosen
SELECT query_id, category, product_count, score, fallback FROM chosen_attrs
