-- Per product the interval of days that most exceeds twice its usual pace, over all intervals between two days with reviews.
WITH current AS (
  SELECT * FROM (SELECT DISTINCT ON (review_id) * FROM user_reviews ORDER BY review_id, ingested_at DESC)
  WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND text IS NOT NULL
), days AS (
  SELECT parent_asin, reviewed_at::DATE AS day, count(*)::BIGINT AS n, sum(rating) AS stars FROM current GROUP BY 1, 2
), sums AS (
  SELECT *, sum(n) OVER w AS upto, sum(stars) OVER w AS upto_stars FROM days WINDOW w AS (PARTITION BY parent_asin ORDER BY day)
), products AS (
  SELECT parent_asin, sum(n)::BIGINT AS n, sum(stars) AS stars, max(day) - min(day) + 1 AS span FROM days GROUP BY 1
), intervals AS (
  SELECT p.parent_asin, a.day AS first_day, b.day AS last_day, (b.upto - a.upto + a.n)::BIGINT AS reviews,
         b.upto_stars - a.upto_stars + a.stars AS inside, p.n, p.stars, p.span,
         (b.upto - a.upto + a.n) * p.span - 2 * p.n * (b.day - a.day + 1) AS parts
  FROM products p JOIN sums a ON a.parent_asin = p.parent_asin JOIN sums b ON b.parent_asin = a.parent_asin AND b.day >= a.day
), best AS (
  SELECT *, row_number() OVER (PARTITION BY parent_asin ORDER BY parts DESC, last_day - first_day, first_day) AS place
  FROM intervals WHERE parts > 0
)
SELECT parent_asin, first_day, last_day, reviews, (parts / span)::DOUBLE AS score, inside / reviews AS avg_rating,
       CASE WHEN n > reviews THEN (stars - inside) / (n - reviews) END AS other_avg_rating
FROM best WHERE place = 1
