SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY created_at DESC, review_id DESC))::INT AS position,
       review_id, reviewer, text, rating, created_at
FROM reviews
QUALIFY position <= 50
