WITH asked AS (
    SELECT DISTINCT request_id, lower(regexp_replace(coalesce(q, ''), {{blanks}})) AS term
    FROM lookup_requests
    WHERE route = 'search'
), folded AS (
    SELECT book_id, translate(title, {{ascii_cases}}) AS title, translate(author, {{ascii_cases}}) AS author FROM books
)
SELECT request_id, term, count(book_id) AS hits, first(book_id ORDER BY title, book_id) AS first_book_id
FROM asked LEFT JOIN folded ON title LIKE '%' || term || '%' OR author LIKE '%' || term || '%'
GROUP BY request_id, term
