SELECT loans.loan_id, students.name AS student, books.title AS book, borrowed_on, due_on,
       (SELECT name FROM librarians WHERE librarian_id = checked_out_by) AS librarian
FROM loans JOIN students USING (student_id) JOIN books USING (book_id)
WHERE returned_on IS NULL
ORDER BY due_on, loan_id
