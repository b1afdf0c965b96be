WITH
-- include: published_categories
-- include: texts
SELECT query_id,
    CASE WHEN cluster_id IS NOT NULL THEN
        base || ' из категории ''' || category || '''. ML-кластеризация (KMeans): кластер #' || cluster_id::VARCHAR
            || '. Ключевые слова: ' || array_to_string(list_slice(all_keywords, 1, 5), ', ') || '.'
    ELSE
        base || ' из категории ''' || category || ''' (' || product_count::VARCHAR || ' товаров). Характеристики: '
            || array_to_string(list_slice(coalesce(top_keywords, []::VARCHAR[]), 1, 4), ', ') || '.'
    END AS seo_description
FROM texts
