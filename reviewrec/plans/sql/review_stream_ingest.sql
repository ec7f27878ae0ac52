-- Valid records as staged by the stream, every stored row once.
SELECT review_id, user_id, parent_asin, rating, text, ingested_at FROM user_reviews
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND text IS NOT NULL
