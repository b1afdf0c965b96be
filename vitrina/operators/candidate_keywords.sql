WITH
-- include: published_categories
-- include: texts
SELECT query_id, category, candidates FROM candidates
