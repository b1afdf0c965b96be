WITH
-- include: published_categories
-- include: resolved
SELECT query_id, category, word, cluster_id FROM title_match
