-- First 100 unseen products by id for each requested, indexed user.
WITH valid AS (
  SELECT review_id, user_id, parent_asin, rating, text FROM user_reviews
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND text IS NOT NULL
), listing AS (
  SELECT parent_asin, title FROM product_meta WHERE parent_asin IS NOT NULL AND title IS NOT NULL
), staged AS (
  SELECT v.review_id, v.user_id, v.parent_asin, v.rating, v.text, l.title
  FROM valid v LEFT JOIN listing l ON v.parent_asin = l.parent_asin
),
items AS (SELECT parent_asin, CAST(row_number() OVER (ORDER BY parent_asin) - 1 AS INTEGER) AS item_idx
          FROM (SELECT DISTINCT parent_asin FROM staged) p),
asked AS (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IN (SELECT user_id FROM staged)),
seen AS (SELECT DISTINCT user_id, parent_asin FROM staged WHERE user_id IN (SELECT user_id FROM asked)),
unseen AS (
  SELECT a.user_id, i.parent_asin, i.item_idx,
         row_number() OVER (PARTITION BY a.user_id ORDER BY i.item_idx) AS rn
  FROM asked a CROSS JOIN items i
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = a.user_id AND s.parent_asin = i.parent_asin)
)
SELECT user_id, parent_asin, item_idx FROM unseen WHERE rn <= 100
