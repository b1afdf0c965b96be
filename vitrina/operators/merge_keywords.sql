WITH
-- include: published_categories
-- include: texts
SELECT query_id, category, all_keywords FROM merged
