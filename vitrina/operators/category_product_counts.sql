WITH
-- include: products
SELECT category, count(*)::BIGINT AS product_count FROM products GROUP BY category
