SELECT
    (SELECT count(*) FROM sku_clusters) AS products,
    (SELECT count(*) FROM category_words) AS categories,
    (SELECT count(DISTINCT cluster_id) FROM sku_clusters) AS clusters,
    (SELECT count(*) FROM cluster_words) AS keyword_clusters,
    (SELECT count(*) FROM (SELECT DISTINCT cluster_id FROM sku_clusters) u
      WHERE NOT EXISTS (SELECT 1 FROM cluster_words w WHERE w.cluster_id = u.cluster_id)) AS empty_clusters
