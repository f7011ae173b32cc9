-- The distinct read requests that name a book, with that book resolved.
WITH typed AS (
    SELECT DISTINCT request_id, route, row_limit, received_at,
           regexp_replace(coalesce(book_id, ''), {{blanks}}) AS book_id,
           regexp_replace(coalesce(title, ''), {{blanks}}) AS title
    FROM lookup_requests
    WHERE route IN ('reviews', 'average')
)
{{with_resolved_book}}
