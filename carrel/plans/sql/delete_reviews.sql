WITH named AS (
    SELECT DISTINCT request_id,
           CASE WHEN regexp_full_match(review_id, '[[:xdigit:]]{24}') THEN lower(review_id) END AS id
    FROM review_requests
    WHERE kind = 'delete'
)
SELECT request_id, id AS review_id, CASE WHEN id IS NULL THEN 'invalid review id' END AS error,
       reviews.review_id IS NOT NULL AND request_id = min(request_id) OVER (PARTITION BY id) AS removed
FROM named LEFT JOIN reviews ON reviews.review_id = id
