SELECT 'students' AS table_name, student_id AS row_id, 'year_of_study_invalid' AS rule
FROM students WHERE year_of_study NOT BETWEEN 1 AND 8
UNION ALL SELECT 'books', book_id, 'author_required' FROM books WHERE author IS NULL
UNION ALL
SELECT 'books', book_id, 'publication_year_invalid' FROM books WHERE publication_year NOT BETWEEN 1400 AND 2100
UNION ALL SELECT 'librarians', librarian_id, 'shift_invalid' FROM librarians WHERE shift NOT IN ('morning', 'evening')
UNION ALL SELECT 'loans', loan_id, 'due_on_invalid' FROM loans WHERE due_on < borrowed_on
UNION ALL SELECT 'loans', loan_id, 'returned_before_borrowed' FROM loans WHERE returned_on < borrowed_on
UNION ALL SELECT 'fines', fine_id, 'amount_invalid' FROM fines WHERE amount < 0
UNION ALL SELECT 'fines', fine_id, 'status_invalid' FROM fines WHERE status NOT IN ('unpaid', 'paid', 'waived')
