SELECT (row_number() OVER (ORDER BY product_count DESC, category))::INTEGER AS rank, category, product_count, top_keywords
FROM category_words
ORDER BY product_count DESC, category
LIMIT 5
