SELECT review_id, r.book_id, coalesce(b.title, 'Book ' || r.book_id) AS title, b.book_id IS NOT NULL AS known
FROM reviews r
LEFT JOIN books b ON b.book_id = CASE WHEN regexp_full_match(r.book_id, '[0-9]+') THEN TRY_CAST(r.book_id AS BIGINT) END
