WITH charges AS (
    SELECT * FROM fines WHERE reason IN ('Overdue (not returned)', 'Returned late', 'Manual late fee')
), totals AS (
    SELECT loan_id, any_value(coalesce(returned_on, DATE '2024-02-01') > due_on) AS late,
           count(fine_id) AS fine_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS charged
    FROM loans FULL JOIN charges USING (loan_id)
    GROUP BY loan_id
)
SELECT loan_id,
       CASE WHEN late IS NULL THEN 'no_such_loan' WHEN NOT late THEN 'not_late'
            WHEN fine_count = 0 THEN 'uncharged' ELSE 'charged_repeatedly' END AS finding,
       fine_count, charged
FROM totals
WHERE late IS NULL OR fine_count <> late::INT
