SELECT 'students' AS table_name, count(*) AS row_count FROM students
UNION ALL SELECT 'books', count(*) FROM books
UNION ALL SELECT 'librarians', count(*) FROM librarians
UNION ALL SELECT 'loans', count(*) FROM loans
UNION ALL SELECT 'fines', count(*) FROM fines
