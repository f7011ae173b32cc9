SELECT fine_id, student_id, row_number() OVER statement AS line_number, issued_on, amount, status,
       coalesce(sum(amount) FILTER (status = 'unpaid') OVER statement, 0)::DECIMAL(22, 2) AS balance
FROM fines JOIN loans USING (loan_id) JOIN students USING (student_id)
WINDOW statement AS (PARTITION BY student_id ORDER BY issued_on, fine_id)
