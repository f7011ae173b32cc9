WITH history AS (
    SELECT book_id,
           count(loan_id) FILTER (returned_on IS NULL) AS open_loans,
           min(due_on) FILTER (returned_on IS NULL) AS next_due,
           first(student_id ORDER BY borrowed_on DESC, loan_id DESC) AS last_student_id,
           max(returned_on) AS last_return
    FROM books LEFT JOIN loans USING (book_id)
    GROUP BY book_id
)
SELECT book_id,
       CASE WHEN open_loans = 0 THEN 'available' WHEN next_due < DATE '2024-02-01' THEN 'overdue' ELSE 'on_loan' END
           AS state,
       open_loans, next_due, last_student_id,
       CASE WHEN open_loans = 0 THEN (DATE '2024-02-01' - last_return)::INT END AS idle_days
FROM history
