WITH readers AS (
    SELECT student_id, book_id, count(*) OVER (PARTITION BY book_id) AS audience
    FROM (SELECT DISTINCT student_id, book_id FROM ({{valid_loans}}))
)
SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS shared,
       shared / (a.audience + b.audience - shared) AS similarity
FROM readers a JOIN readers b ON a.student_id = b.student_id AND a.book_id < b.book_id
GROUP BY a.book_id, b.book_id, a.audience, b.audience
HAVING shared >= 3
