-- The verdict on each book that was submitted on its own.
SELECT payload_id, route,
       CASE WHEN void THEN 'bad type' WHEN complete THEN NULL WHEN route = 'lenient' THEN 'Title is required'
            ELSE 'title, author, and image_url are required' END AS error,
       CASE WHEN complete AND NOT void THEN COLUMNS(['title', 'publication_year', 'author', 'image_url']) END
FROM ({{submitted_books}})
