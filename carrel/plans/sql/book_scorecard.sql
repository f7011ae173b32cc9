WITH lending AS (
    SELECT book_id, title, count(loan_id) AS loans_count, count(DISTINCT student_id) AS borrowers,
           count(*) FILTER (returned_on > due_on) AS late_returns
    FROM books LEFT JOIN loans USING (book_id)
    GROUP BY book_id, title
), fined AS (
    SELECT book_id, sum(amount) AS total FROM fines JOIN loans USING (loan_id) GROUP BY book_id
)
SELECT lending.*, coalesce(total, 0)::DECIMAL(22, 2) AS fines_total, coalesce(review_count, 0) AS review_count,
       mean_rating, rank() OVER (ORDER BY loans_count DESC) AS demand_rank
FROM lending LEFT JOIN fined USING (book_id) LEFT JOIN ({{pooled_ratings}}) USING (book_id)
