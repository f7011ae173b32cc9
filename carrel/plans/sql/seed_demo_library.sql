WITH numbered AS (
    SELECT title, row_number() OVER (ORDER BY book_id) AS i,
           (SELECT count(*) FROM students) AS student_count, (SELECT count(*) FROM librarians) AS librarian_count
    FROM books
), assigned AS (
    SELECT *, (i - 1) % student_count + 1 AS s, (i - 1) % nullif(librarian_count, 0) + 1 AS l,
           DATE '2024-01-08' + ((i - 1) % 12)::INT AS day, i % 2 = 0 AS is_back, i * 7919 % 1000003 AS dice
    FROM numbered
    WHERE student_count > 0
)
SELECT i AS loan_id, title, 'Student ' || s AS student, ['CS', 'Math', 'Physics', 'Biology'][s % 4 + 1] AS major,
       (s % 4 + 1)::INT AS year_of_study, 'Librarian ' || l AS librarian, ['evening', 'morning'][l % 2 + 1] AS shift,
       day AS borrowed_on, day + 8 AS due_on, CASE WHEN is_back THEN day + 10 END AS returned_on,
       if(is_back, 'Returned late', 'Overdue (not returned)') AS fine_reason,
       (if(is_back, 300 + dice % 300, 500 + dice % 500) * 0.01)::DECIMAL(12, 2) AS fine_amount
FROM assigned
