-- Catalogue listings with a key and a title.
SELECT parent_asin, title FROM product_meta WHERE parent_asin IS NOT NULL AND title IS NOT NULL
