-- Stockable products in category 'All / Spares' or below it.
SELECT id AS product_id, category FROM product
WHERE type = 'product' AND (category = 'All / Spares' OR starts_with(category, 'All / Spares / '))
