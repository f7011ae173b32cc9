SELECT payload_id, position,
       (SELECT coalesce(max(book_id), 0) FROM books) + row_number() OVER (ORDER BY payload_id, position) AS book_id,
       title, publication_year, author, image_url
FROM ({{submitted_books}})
WHERE route IN ('strict', 'lenient', 'bulk') AND complete AND NOT void
