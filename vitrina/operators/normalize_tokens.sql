WITH
-- include: keyworded
SELECT sku_id, category, raw_title, normalized FROM normalized_lists
