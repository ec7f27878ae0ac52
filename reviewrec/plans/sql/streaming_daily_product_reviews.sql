-- Valid records and distinct reviews per product and UTC day of writing.
SELECT parent_asin, CAST(timezone('UTC', reviewed_at) AS DATE) AS day, count(*) AS records,
       count(DISTINCT review_id) AS reviews
FROM user_reviews
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND text IS NOT NULL
GROUP BY parent_asin, day
