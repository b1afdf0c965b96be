-- include: chosen
-- Title match: the first phrase word longer than three characters found in
-- a lower-cased title of the chosen category; lowest cluster among those.
title_words AS (
    SELECT query_id, category, word, pos
    FROM (SELECT query_id, category, unnest(words) AS word, generate_subscripts(words, 1) AS pos
          FROM chosen_attrs WHERE category IS NOT NULL)
    WHERE length(word) > 3
),
title_hits AS (
    SELECT w.query_id, w.category, w.word, w.pos, min(s.cluster_id) AS cluster_id
    FROM title_words w JOIN sku_clusters s
      ON s.category = w.category AND contains(lower(s.raw_title), w.word)
    GROUP BY w.query_id, w.category, w.word, w.pos
),
title_match AS (
    SELECT query_id, category, word, cluster_id::INTEGER AS cluster_id
    FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY pos) AS rn FROM title_hits)
    WHERE rn = 1
),
cluster_counts AS (
    SELECT category, cluster_id, count(*) AS n FROM sku_clusters GROUP BY category, cluster_id
),
dominant AS (
    SELECT category, cluster_id::INTEGER AS cluster_id, total AS products
    FROM (SELECT *, sum(n) OVER (PARTITION BY category) AS total,
                 row_number() OVER (PARTITION BY category ORDER BY n DESC, cluster_id) AS rn
          FROM cluster_counts)
    WHERE rn = 1
),
resolved AS (
    SELECT a.*, coalesce(t.cluster_id, d.cluster_id) AS cluster_id,
        CASE WHEN t.cluster_id IS NOT NULL THEN 'title' WHEN d.cluster_id IS NOT NULL THEN 'dominant' END AS source
    FROM chosen_attrs a
    LEFT JOIN title_match t ON t.query_id = a.query_id
    LEFT JOIN dominant d ON d.category = a.category
),
with_cluster_words AS (
    SELECT r.*, coalesce(cw.cluster_keywords, []::VARCHAR[]) AS cluster_keywords
    FROM resolved r LEFT JOIN cluster_words cw ON cw.cluster_id = r.cluster_id
),
