WITH
-- include: category_top
SELECT category, top_keywords, total_keyword_count FROM category_top
