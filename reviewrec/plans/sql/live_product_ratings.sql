-- Reviews and mean stars per product, over the latest arrival of every review, if valid.
SELECT parent_asin, count(*) AS reviews, avg(rating) AS avg_rating
FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
  FROM user_reviews
) t
WHERE rn = 1 AND user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND text IS NOT NULL
GROUP BY parent_asin
