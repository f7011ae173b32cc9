WITH gone_students AS (
    SELECT student_id FROM students INTERSECT SELECT student_id FROM desk_requests WHERE kind = 'delete_student'
), gone_books AS (
    SELECT book_id FROM books INTERSECT SELECT book_id FROM desk_requests WHERE kind = 'delete_book'
), causes AS (
    SELECT loan_id,
           CASE WHEN loan_id IN (SELECT loan_id FROM desk_requests WHERE kind = 'delete_loan') THEN 'requested'
                WHEN student_id IN (FROM gone_students) THEN 'student'
                WHEN book_id IN (FROM gone_books) THEN 'book' END AS cause
    FROM loans
)
SELECT 'students' AS table_name, student_id AS row_id, 'requested' AS cause FROM gone_students
UNION ALL SELECT 'books', book_id, 'requested' FROM gone_books
UNION ALL SELECT 'loans', loan_id, cause FROM causes WHERE cause IS NOT NULL
UNION ALL SELECT 'fines', fine_id, 'loan' FROM fines JOIN causes USING (loan_id) WHERE cause IS NOT NULL
