WITH
-- include: keyworded
SELECT sku_id, category, raw_title, word FROM keyword_occurrences WHERE length(word) >= 3
