WITH aged AS (
    SELECT major, student_id, amount, DATE '2024-02-01' - issued_on AS age
    FROM fines JOIN loans USING (loan_id) JOIN students USING (student_id)
    WHERE status = 'unpaid'
), bands AS (
    SELECT major,
           CASE WHEN age > 365 THEN '366+' WHEN age > 90 THEN '91-365' WHEN age > 30 THEN '31-90' ELSE '0-30' END
               AS age_band,
           count(*) AS fine_count, count(DISTINCT student_id) AS debtors, sum(amount)::DECIMAL(22, 2) AS total_unpaid
    FROM aged
    GROUP BY ALL
)
SELECT *, total_unpaid::DOUBLE / nullif(sum(total_unpaid) OVER (PARTITION BY major), 0)::DOUBLE AS share FROM bands
