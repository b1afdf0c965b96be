WITH
-- include: keyworded
SELECT sku_id, category, raw_title, array_to_string(keywords, ' ') AS text_keywords, keywords FROM keyworded
