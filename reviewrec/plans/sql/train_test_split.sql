-- Seeded 80/20 split of polar rows by the MD5 of '42:' and the review id.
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
SELECT review_id, CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END::DOUBLE AS sentiment_label,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS part
FROM staged WHERE rating <= 2 OR rating >= 4
