-- Validity of every raw record and its first failing check.
SELECT review_id, ingested_at, reason IS NULL AS is_valid, reason
FROM (
  SELECT review_id, ingested_at,
         CASE WHEN user_id IS NULL THEN 'null_user_id'
              WHEN parent_asin IS NULL THEN 'null_parent_asin'
              WHEN rating IS NULL THEN 'null_rating'
              WHEN isnan(rating) THEN 'nan_rating'
              WHEN text IS NULL THEN 'null_text' END AS reason
  FROM user_reviews
) t
