-- Each reviewed book id with its title or placeholder, its mean rating and its number of reviews.
SELECT t.book_id, t.title, sum(r.rating) / count(*) AS mean, count(*) AS count,
       printf('%.2f', mean)::DOUBLE AS avg_rating
FROM ({{attach_titles}}) t JOIN reviews r USING (review_id)
GROUP BY t.book_id, t.title
