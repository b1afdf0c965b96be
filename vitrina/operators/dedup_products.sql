WITH
-- include: products
SELECT * FROM products
