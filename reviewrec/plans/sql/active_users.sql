-- Users with at least three staged rows.
WITH valid AS (
  SELECT review_id, user_id, parent_asin, rating, text FROM user_reviews
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND text IS NOT NULL
), listing AS (
  SELECT parent_asin, title FROM product_meta WHERE parent_asin IS NOT NULL AND title IS NOT NULL
), staged AS (
  SELECT v.review_id, v.user_id, v.parent_asin, v.rating, v.text, l.title
  FROM valid v LEFT JOIN listing l ON v.parent_asin = l.parent_asin
)
SELECT user_id, count(*) AS review_count FROM staged GROUP BY user_id HAVING count(*) >= 3
