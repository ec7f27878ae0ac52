-- Valid records per rating value (no product join).
SELECT rating, count(*) AS count FROM user_reviews
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND text IS NOT NULL
GROUP BY rating
