-- The typed lines of the export, each with its own id and the list of rules that it breaks.
SELECT *,
       CASE table_name WHEN 'students' THEN student_id WHEN 'books' THEN book_id WHEN 'librarians' THEN librarian_id
                       WHEN 'loans' THEN loan_id ELSE fine_id END AS row_id,
       [rule.key FOR rule IN map_entries(MAP {
           'student_id_required': table_name IN ('students', 'loans') AND student_id IS NULL,
           'book_id_required': table_name IN ('books', 'loans') AND book_id IS NULL,
           'librarian_id_required': table_name = 'librarians' AND librarian_id IS NULL,
           'loan_id_required': table_name IN ('loans', 'fines') AND loan_id IS NULL,
           'fine_id_required': table_name = 'fines' AND fine_id IS NULL,
           'name_required': table_name IN ('students', 'librarians') AND name IS NULL,
           'email_required': table_name IN ('students', 'librarians') AND email IS NULL,
           'title_required': table_name = 'books' AND title IS NULL,
           'author_required': table_name = 'books' AND author IS NULL,
           'shift_required': table_name = 'librarians' AND shift IS NULL,
           'borrowed_on_required': table_name = 'loans' AND borrowed_on IS NULL,
           'due_on_required': table_name = 'loans' AND due_on IS NULL,
           'amount_required': table_name = 'fines' AND amount IS NULL,
           'issued_on_required': table_name = 'fines' AND issued_on IS NULL,
           'status_required': table_name = 'fines' AND status IS NULL,
           'year_of_study_invalid': year_of_study < 1 OR year_of_study > 8,
           'publication_year_invalid': publication_year < 1400 OR publication_year > 2100,
           'shift_invalid': shift <> 'morning' AND shift <> 'evening',
           'due_on_invalid': due_on < borrowed_on,
           'amount_invalid': amount < 0,
           'status_invalid': status <> 'unpaid' AND status <> 'paid' AND status <> 'waived'
       }) IF rule.value] AS broken
FROM ({{read_import_rows}})
