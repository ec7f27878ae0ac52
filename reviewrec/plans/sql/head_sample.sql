-- First 10,000 raw records by review id, then arrival time.
SELECT * FROM user_reviews ORDER BY review_id, ingested_at LIMIT 10000
