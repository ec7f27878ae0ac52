-- Users, products, cells, filled pairs, density and sparsity.
WITH valid AS (
  SELECT review_id, user_id, parent_asin, rating, text FROM user_reviews
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND text IS NOT NULL
), listing AS (
  SELECT parent_asin, title FROM product_meta WHERE parent_asin IS NOT NULL AND title IS NOT NULL
), staged AS (
  SELECT v.review_id, v.user_id, v.parent_asin, v.rating, v.text, l.title
  FROM valid v LEFT JOIN listing l ON v.parent_asin = l.parent_asin
),
s AS (SELECT count(DISTINCT user_id) AS u, count(DISTINCT parent_asin) AS p,
             (SELECT count(*) FROM (SELECT DISTINCT user_id, parent_asin FROM staged) d) AS f FROM staged)
SELECT u AS num_users, p AS num_products, u * p AS matrix_cells, f AS filled_pairs,
       CASE WHEN u * p > 0 THEN f / (u * p)::DOUBLE END AS density,
       CASE WHEN u * p > 0 THEN 1 - f / (u * p)::DOUBLE END AS sparsity
FROM s
