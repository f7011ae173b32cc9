WITH dumped(table_name, row_id, nulls) AS (
    SELECT 'students', student_id, [major IS NULL, year_of_study IS NULL] FROM students
    UNION ALL
    SELECT 'books', book_id, [author IS NULL, category IS NULL, publication_year IS NULL, image_url IS NULL] FROM books
    UNION ALL SELECT 'librarians', librarian_id, [false] FROM librarians
    UNION ALL SELECT 'loans', loan_id, [checked_out_by IS NULL, returned_on IS NULL] FROM loans
    UNION ALL SELECT 'fines', fine_id, [reason IS NULL] FROM fines
)
SELECT table_name, row_id, row_number() OVER (PARTITION BY table_name ORDER BY row_id) AS position,
       list_sum(nulls::INT[])::INT AS null_fields
FROM dumped
