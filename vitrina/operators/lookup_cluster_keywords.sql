WITH
-- include: published_categories
-- include: resolved
SELECT query_id, cluster_id::INTEGER AS cluster_id, cluster_keywords FROM with_cluster_words
