WITH dated AS (SELECT book_id, date_trunc('month', created_at)::DATE AS month, rating FROM reviews)
SELECT m.book_id, m.month, count(*) FILTER (r.month = m.month) AS review_count,
       avg(rating) FILTER (r.month = m.month) AS mean_rating, avg(rating) AS running_mean,
       avg(rating) FILTER (r.month >= m.month - INTERVAL 2 MONTH) AS recent_mean
FROM (SELECT DISTINCT book_id, month FROM dated) m JOIN dated r ON r.book_id = m.book_id AND r.month <= m.month
GROUP BY m.book_id, m.month
