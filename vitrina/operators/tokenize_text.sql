WITH
-- include: keyworded
SELECT sku_id, category, raw_title, tokens FROM token_lists
