SELECT book_id, count(*) AS review_count, printf('%.2f', sum(rating) / count(*))::DOUBLE AS avg_rating,
       max(created_at) AS last_review_at
FROM reviews
GROUP BY book_id
