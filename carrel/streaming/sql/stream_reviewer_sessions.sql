WITH starts AS (
    SELECT reviewer, created_at
    FROM reviews
    WINDOW in_order AS (PARTITION BY reviewer ORDER BY created_at)
    QUALIFY coalesce(created_at > lag(created_at) OVER in_order + INTERVAL 30 MINUTE, true)
)
SELECT reviewer, starts.created_at AS first_at, max(reviews.created_at) AS last_at, count(*) AS review_count,
       avg(rating) AS mean_rating
FROM reviews ASOF JOIN starts USING (reviewer, created_at)
GROUP BY reviewer, starts.created_at
