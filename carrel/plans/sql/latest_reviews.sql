SELECT review_id, (row_number() OVER (ORDER BY created_at DESC, review_id DESC))::INT AS position,
       book_id, reviewer, text, rating, created_at
FROM reviews
QUALIFY position <= 50
ORDER BY position
