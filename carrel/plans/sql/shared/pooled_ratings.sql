-- Reviews per book number, whatever leading zeros their book ids have.
SELECT TRY_CAST(book_id AS BIGINT) AS book_id, count(*) AS review_count, sum(rating) / count(*) AS mean_rating
FROM reviews
WHERE regexp_full_match(book_id, '[0-9]+')
GROUP BY 1
