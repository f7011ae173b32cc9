-- The fine that each overdue loan (turn 1) and each late return (turn 2) is charged.
WITH scrambled AS (SELECT *, (loan_id % 1000003 + 1000003) * 7919 % 1000003 AS dice FROM loans)
SELECT 1 AS turn, loan_id, ((500 + dice % 500) * 0.01)::DECIMAL(12, 2) AS amount, DATE '2024-02-01' AS issued_on,
       'Overdue (not returned)' AS reason, 'unpaid' AS status
FROM scrambled WHERE returned_on IS NULL AND due_on < DATE '2024-02-01'
UNION ALL
SELECT 2, loan_id, ((300 + dice % 300) * 0.01)::DECIMAL(12, 2), returned_on, 'Returned late', 'unpaid'
FROM scrambled WHERE returned_on > due_on
