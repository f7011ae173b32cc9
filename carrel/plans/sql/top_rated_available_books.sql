SELECT book_id, category,
       (row_number() OVER (PARTITION BY category ORDER BY mean_rating DESC, review_count DESC, book_id))::INT
           AS position,
       title, mean_rating, review_count
FROM books JOIN ({{pooled_ratings}}) USING (book_id)
WHERE review_count >= 3 AND book_id NOT IN (SELECT book_id FROM loans WHERE returned_on IS NULL)
QUALIFY position <= 10
