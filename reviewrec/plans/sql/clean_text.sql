-- Letters and white space only, lower-cased, white space trimmed from both ends.
SELECT review_id, text,
       lower(regexp_replace(
         regexp_replace(coalesce(text, ''),
           '[^a-zA-Z\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'),
         '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
         '', 'g')) AS cleaned_text
FROM user_reviews
WHERE user_id IS NOT NULL AND parent_asin IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND text IS NOT NULL
