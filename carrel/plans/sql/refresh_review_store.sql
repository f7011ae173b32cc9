WITH everything AS (
    SELECT book_id, rating,
           if(review_id IN (SELECT review_id FROM ({{delete_reviews}}) WHERE removed), 'deleted', 'kept') AS fate
    FROM reviews
    UNION ALL
    SELECT book_id, rating, 'added' FROM ({{ingest_reviews}}) WHERE error IS NULL
)
SELECT book_id, count(*) FILTER (fate <> 'added') AS count_before, count(*) FILTER (fate = 'added') AS added,
       count(*) FILTER (fate = 'deleted') AS deleted, count(*) FILTER (fate <> 'deleted') AS count_after,
       avg(rating) FILTER (fate <> 'deleted') AS mean_rating
FROM everything
GROUP BY book_id
