WITH
-- include: published_categories
-- include: chosen
SELECT query_id, category, score_milli / 1000.0 AS score FROM all_scores WHERE matched
