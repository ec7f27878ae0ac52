-- Review records with user, product, rating (not NaN) and text present.
SELECT review_id, user_id, parent_asin, rating, text FROM user_reviews
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND text IS NOT NULL
