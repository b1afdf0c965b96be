-- The category table scored against: the published index as given.
category_source AS (
    SELECT category, top_keywords, total_keyword_count, product_count FROM category_words
),
