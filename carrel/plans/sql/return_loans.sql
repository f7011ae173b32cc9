SELECT loan_id, 'UPDATED LOAN' AS stage, borrowed_on, due_on, DATE '2024-02-01' AS returned_on
FROM loans
WHERE loans.returned_on IS NULL AND loan_id IN (SELECT loan_id FROM desk_requests WHERE kind = 'return')
