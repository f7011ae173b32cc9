WITH days AS (
    SELECT book_id, created_at::DATE AS day, count(*) AS review_count, count(DISTINCT reviewer) AS reviewers,
           avg(rating) AS mean_rating
    FROM reviews
    GROUP BY ALL
    HAVING review_count >= 5
)
SELECT book_id, day, review_count, count(*) FILTER (created_at::DATE BETWEEN day - 30 AND day - 1) AS prior_count,
       reviewers, mean_rating, avg(rating) FILTER (created_at::DATE <> day) AS other_mean
FROM days JOIN reviews USING (book_id)
GROUP BY book_id, day, review_count, reviewers, mean_rating
HAVING review_count > prior_count
