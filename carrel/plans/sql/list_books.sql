SELECT book_id, row_number() OVER (ORDER BY translate(title, {{ascii_cases}}), book_id) AS position,
       title, publication_year, ifnull(author, '') AS author, ifnull(image_url, '') AS image_url
FROM books
ORDER BY position
