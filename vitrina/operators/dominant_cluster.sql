WITH
cluster_counts AS (
    SELECT category, cluster_id, count(*) AS n FROM sku_clusters GROUP BY category, cluster_id
)
SELECT category, cluster_id::INTEGER AS cluster_id, total AS products
FROM (SELECT *, sum(n) OVER (PARTITION BY category)::BIGINT AS total,
             row_number() OVER (PARTITION BY category ORDER BY n DESC, cluster_id) AS rn
      FROM cluster_counts)
WHERE rn = 1
