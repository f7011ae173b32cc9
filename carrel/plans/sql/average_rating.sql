SELECT request_id, book_id, avg_rating, CASE WHEN book_id IS NOT NULL THEN coalesce(count, 0) END AS count,
       CASE WHEN book_id IS NULL THEN 'book_id or title required' END AS error
FROM ({{resolved_lookups}}) LEFT JOIN ({{titled_ratings}}) USING (book_id)
WHERE route = 'average'
