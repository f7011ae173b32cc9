SELECT s.student_id, s.name, s.email, count(*) AS overdue_loans, list(title ORDER BY due_on, loan_id) AS titles,
       (DATE '2024-02-01' - min(due_on))::INT AS max_days_overdue, owed.total_unpaid
FROM loans
JOIN students s USING (student_id)
JOIN books USING (book_id)
JOIN ({{unpaid_fines_per_student}}) owed USING (student_id)
WHERE returned_on IS NULL AND due_on < DATE '2024-02-01'
GROUP BY s.student_id, s.name, s.email, owed.total_unpaid
