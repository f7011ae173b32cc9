SELECT * FROM loans SEMI JOIN students USING (student_id) SEMI JOIN books USING (book_id)
