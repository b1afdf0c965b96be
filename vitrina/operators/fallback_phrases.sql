WITH
-- include: published_categories
-- include: chosen
SELECT query_id, query, best_score FROM chosen_attrs WHERE fallback
