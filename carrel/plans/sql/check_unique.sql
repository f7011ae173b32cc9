WITH lines AS (SELECT * FROM ({{checked_lines}}) WHERE readable), claims AS (
    SELECT line_id, rtrim(table_name, 's') || '_id' AS column_name, table_name, row_id::VARCHAR AS value FROM lines
    UNION ALL
    SELECT line_id, 'email', table_name, email FROM lines
), stored(table_name, column_name, value) AS (
    SELECT 'students', 'student_id', student_id::VARCHAR FROM students
    UNION SELECT 'students', 'email', email FROM students
    UNION SELECT 'books', 'book_id', book_id::VARCHAR FROM books
    UNION SELECT 'librarians', 'librarian_id', librarian_id::VARCHAR FROM librarians
    UNION SELECT 'librarians', 'email', email FROM librarians
    UNION SELECT 'loans', 'loan_id', loan_id::VARCHAR FROM loans
    UNION SELECT 'fines', 'fine_id', fine_id::VARCHAR FROM fines
)
SELECT line_id, column_name, table_name, CASE WHEN stored.value IS NULL THEN 'batch' ELSE 'stored' END AS clash,
       min(line_id) OVER (PARTITION BY table_name, column_name, value) AS first_line_id
FROM claims LEFT JOIN stored USING (table_name, column_name, value)
WHERE claims.value IS NOT NULL
QUALIFY stored.value IS NOT NULL OR line_id > first_line_id
