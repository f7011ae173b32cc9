WITH sequenced AS (
    SELECT *, lead(review_id) OVER by_author IS NULL AS is_last,
           rating = lag(rating) OVER by_author AND text = lag(text) OVER by_author
               AND created_at <= lag(created_at) OVER by_author + INTERVAL 60 SECOND AS is_double
    FROM reviews
    WINDOW by_author AS (PARTITION BY book_id, reviewer ORDER BY created_at, review_id)
)
SELECT book_id, count(*) AS review_count, count(DISTINCT reviewer) AS reviewers,
       count(*) FILTER (is_double) AS double_submissions, avg(rating) AS mean_rating,
       avg(rating) FILTER (is_last) AS latest_mean
FROM sequenced
GROUP BY book_id
HAVING NOT bool_and(is_last)
