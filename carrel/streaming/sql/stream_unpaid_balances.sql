WITH debts AS (
    SELECT student_id, amount, EXISTS (FROM desk_requests r WHERE kind = 'pay' AND r.fine_id = fines.fine_id) AS paid
    FROM fines JOIN loans USING (loan_id) JOIN students USING (student_id)
    WHERE status = 'unpaid'
)
SELECT student_id, count(*) FILTER (paid) AS fines_paid, sum(if(paid, amount, 0))::DECIMAL(22, 2) AS amount_paid,
       sum(if(paid, 0, amount))::DECIMAL(22, 2) AS total_unpaid
FROM debts
GROUP BY student_id
