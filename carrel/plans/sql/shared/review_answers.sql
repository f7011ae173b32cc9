-- The newest reviews for each request; has_book is false where the request leads to no book.
WITH asked AS (
    SELECT request_id, book_id, regexp_replace(coalesce(row_limit, '50'), {{blanks}}) AS typed_limit
    FROM ({{resolved_lookups}})
    WHERE route = 'reviews'
), ranked AS (
    SELECT *, book_id AS list,
           row_number() OVER (PARTITION BY book_id ORDER BY created_at DESC, review_id DESC) AS position
    FROM reviews
    UNION ALL
    SELECT *, NULL, row_number() OVER (ORDER BY created_at DESC, review_id DESC) FROM reviews
)
SELECT request_id, position, review_id, r.book_id, reviewer, text, rating, created_at, list IS NOT NULL AS has_book
FROM asked a JOIN ranked r ON r.list IS NOT DISTINCT FROM a.book_id
WHERE regexp_full_match(typed_limit, '[+-]?[0-9]+')
  AND (TRY_CAST(typed_limit AS DOUBLE) = 0 OR position <= abs(least(TRY_CAST(typed_limit AS DOUBLE), 200)))
