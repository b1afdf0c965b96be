WITH
-- include: category_top
product_counts AS (
    SELECT category, count(*)::BIGINT AS product_count FROM products GROUP BY category
),
new_index AS (
    SELECT t.category, t.top_keywords, t.total_keyword_count, c.product_count
    FROM category_top t JOIN product_counts c ON t.category = c.category
),
both_indexes AS (
    SELECT coalesce(n.category, o.category) AS category,
        CASE WHEN o.category IS NULL THEN 'added'
             WHEN n.category IS NULL THEN 'removed'
             WHEN n.top_keywords IS DISTINCT FROM o.top_keywords
               OR n.total_keyword_count IS DISTINCT FROM o.total_keyword_count
               OR n.product_count IS DISTINCT FROM o.product_count THEN 'changed'
             ELSE 'same' END AS status,
        list_filter(coalesce(n.top_keywords, []::VARCHAR[]), lambda w: w IS NOT NULL) AS new_words,
        list_filter(coalesce(o.top_keywords, []::VARCHAR[]), lambda w: w IS NOT NULL) AS old_words,
        o.product_count AS old_product_count, n.product_count AS new_product_count
    FROM new_index n FULL JOIN category_words o ON n.category = o.category
)
SELECT category, status,
    list_filter(new_words, lambda w, i: NOT list_contains(old_words, w) AND list_position(new_words, w) = i) AS keywords_in,
    list_filter(old_words, lambda w, i: NOT list_contains(new_words, w) AND list_position(old_words, w) = i) AS keywords_out,
    old_product_count, new_product_count
FROM both_indexes
