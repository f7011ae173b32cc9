WITH next_fine AS ({{first_unpaid_fine}}), next_loan AS ({{first_active_loan}}), stages AS (
    FROM next_fine
    UNION ALL BY NAME SELECT 'UPDATED' AS stage, fine_id, 'paid' AS status FROM next_fine
    UNION ALL BY NAME FROM next_loan
    UNION ALL BY NAME SELECT * REPLACE ('UPDATED LOAN' AS stage, DATE '2024-02-01' AS returned_on) FROM next_loan
    UNION ALL BY NAME
    SELECT 'INSERTED FINE' AS stage, {{last_fine_id}} + 1 AS fine_id, loan_id, 'unpaid' AS status,
           7.50::DECIMAL(12, 2) AS amount
    FROM loans
    WHERE loan_id = (SELECT max(loan_id) FROM loans)
      AND CASE WHEN loan_id IN (SELECT loan_id FROM next_loan) THEN DATE '2024-02-01' ELSE returned_on END > due_on
)
SELECT stage, fine_id, loan_id, status, amount, borrowed_on, due_on, returned_on FROM stages
