WITH
-- The titles take the place of the search phrases.
search_phrases AS (
    SELECT DISTINCT raw_title AS query_id, raw_title AS query FROM sku_clusters WHERE raw_title IS NOT NULL
),
-- include: published_categories
-- include: chosen
confusion AS (
    SELECT s.category, c.category AS chosen, count(*) AS n
    FROM sku_clusters s JOIN chosen c ON c.query_id = s.raw_title
    GROUP BY s.category, c.category
),
wrong AS (
    SELECT category, chosen, n, row_number() OVER (PARTITION BY category ORDER BY n DESC, chosen) AS rn
    FROM confusion WHERE chosen <> category
),
totals AS (
    SELECT category, sum(n)::BIGINT AS products, coalesce(sum(n) FILTER (chosen = category), 0)::BIGINT AS correct
    FROM confusion GROUP BY category
)
SELECT t.category, t.products, t.correct, t.correct / t.products AS accuracy,
    w.chosen AS confused_with, coalesce(w.n, 0) AS confused
FROM totals t LEFT JOIN wrong w ON w.category = t.category AND w.rn = 1
