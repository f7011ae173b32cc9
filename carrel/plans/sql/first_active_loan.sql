SELECT 'BEFORE RETURN' AS stage, loan_id, borrowed_on, due_on, returned_on
FROM loans
QUALIFY loan_id = min(loan_id) FILTER (returned_on IS NULL) OVER ()
