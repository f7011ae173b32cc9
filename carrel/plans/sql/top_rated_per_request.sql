WITH asked AS (
    SELECT DISTINCT request_id,
           regexp_replace(coalesce(row_limit, '3'), {{blanks}}) AS length,
           regexp_replace(coalesce(min_reviews, '1'), {{blanks}}) AS minimum
    FROM lookup_requests
    WHERE route = 'top'
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY mean DESC, count DESC, book_id))::INT AS position,
       book_id, title, avg_rating, count
FROM asked JOIN ({{titled_ratings}}) ON count >= TRY_CAST(minimum AS DOUBLE)
WHERE regexp_full_match(length, '[+-]?[0-9]+') AND regexp_full_match(minimum, '[+-]?[0-9]+')
QUALIFY position <= least(greatest(TRY_CAST(length AS DOUBLE), 1), 50)
