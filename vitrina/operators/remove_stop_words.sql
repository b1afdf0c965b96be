WITH
-- include: keyworded
SELECT sku_id, category, raw_title, keywords FROM keyworded
