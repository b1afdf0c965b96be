WITH
-- include: published_categories
-- include: resolved
SELECT category,
    count(*) AS phrases,
    count(*) FILTER (WHERE fallback) AS fallbacks,
    count(*) FILTER (WHERE source = 'title') AS title_matches,
    count(*) FILTER (WHERE source = 'dominant') AS dominant_matches,
    count(*) FILTER (WHERE source IS NULL) AS unclustered
FROM resolved
GROUP BY category
