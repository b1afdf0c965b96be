WITH
-- include: published_categories
-- include: texts
SELECT query_id, adjective FROM texts
