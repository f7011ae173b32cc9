-- Each pass keeps the pairs whose ends both had enough partners in the pass before, until nothing changes.
WITH RECURSIVE peeled(student_id, book_id, settled) AS (
    SELECT DISTINCT student_id, book_id, false FROM ({{valid_loans}})
    UNION ALL
    SELECT student_id, book_id, bool_and(stays) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY student_id), count(*) OVER (PARTITION BY book_id)) >= 5 AS stays
        FROM peeled
        WHERE NOT settled
    )
    QUALIFY stays
)
SELECT 'student' AS member_type, student_id AS member_id, count(*) AS partners FROM peeled WHERE settled GROUP BY ALL
UNION ALL
SELECT 'book', book_id, count(*) FROM peeled WHERE settled GROUP BY ALL
