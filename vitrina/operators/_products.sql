-- Catalog rows with a category, one per (raw_title, category): lowest
-- sku_id first, then lowest description, then the other columns, NULLs first.
products AS (
    SELECT sku_id, category, raw_title, description, brand, price, rating, feedbacks, colors
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY raw_title, category
            ORDER BY sku_id NULLS FIRST, description NULLS FIRST, brand NULLS FIRST,
                     price NULLS FIRST, rating NULLS FIRST, feedbacks NULLS FIRST, colors NULLS FIRST
        ) AS rn
        FROM catalog
        WHERE category IS NOT NULL AND category <> ''
    )
    WHERE rn = 1
),
