WITH
-- include: products
SELECT sku_id, category, raw_title, concat_ws(' ', raw_title, description) AS full_text FROM products
