SELECT sku_id, category, raw_title, description, brand, price, rating, feedbacks, colors
FROM catalog
WHERE category IS NOT NULL AND category <> ''
