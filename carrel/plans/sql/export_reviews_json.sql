SELECT review_id, book_id, strftime(created_at, '%a, %d %b %Y %H:%M:%S GMT') AS created_at, rating, reviewer, text
FROM reviews
