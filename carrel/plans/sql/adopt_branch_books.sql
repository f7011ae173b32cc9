SELECT line_id, book_id AS branch_book_id,
       (SELECT coalesce(max(book_id), 0) FROM books) + row_number() OVER (ORDER BY line_id) AS book_id, title
FROM ({{checked_lines}})
WHERE table_name = 'books' AND readable AND len(broken) = 0
