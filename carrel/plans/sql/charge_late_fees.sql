SELECT seq, {{last_fine_id}} + row_number() OVER (ORDER BY seq) AS fine_id, loan_id,
       7.50::DECIMAL(12, 2) AS amount, DATE '2024-02-01' AS issued_on, 'Manual late fee' AS reason, 'unpaid' AS status
FROM (SELECT DISTINCT seq, loan_id FROM desk_requests WHERE kind = 'late_fee') JOIN loans USING (loan_id)
WHERE returned_on > due_on
