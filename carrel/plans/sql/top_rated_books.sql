SELECT book_id, (row_number() OVER (ORDER BY mean DESC, count DESC, book_id))::INT AS position, title, avg_rating, count
FROM ({{titled_ratings}})
QUALIFY position <= 3
ORDER BY position
