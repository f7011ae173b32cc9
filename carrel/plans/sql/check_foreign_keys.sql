SELECT 'loans' AS table_name, loan_id AS row_id, 'student_id' AS column_name, student_id AS missing_id
FROM loans ANTI JOIN students USING (student_id)
UNION ALL
SELECT 'loans', loan_id, 'book_id', book_id FROM loans ANTI JOIN books USING (book_id)
UNION ALL
SELECT 'loans', loan_id, 'checked_out_by', checked_out_by
FROM loans ANTI JOIN librarians ON librarian_id = checked_out_by
WHERE checked_out_by IS NOT NULL
UNION ALL
SELECT 'fines', fine_id, 'loan_id', loan_id FROM fines ANTI JOIN loans USING (loan_id)
