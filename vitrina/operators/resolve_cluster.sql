WITH
-- include: published_categories
-- include: resolved
SELECT query_id, category, cluster_id::INTEGER AS cluster_id, source FROM resolved
