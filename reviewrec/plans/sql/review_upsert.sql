-- Latest arrival of every review id.
SELECT review_id, user_id, asin, parent_asin, rating, title, text, images, helpful_vote,
       verified_purchase, reviewed_at, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
  FROM user_reviews
) t WHERE rn = 1
