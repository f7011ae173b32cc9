WITH turns AS (
    SELECT unnest(generate_series(1, 2 * count(*) - (SELECT count(*) FROM fines))) AS i, count(*) AS n FROM loans
), places AS (
    SELECT loan_id, row_number() OVER (ORDER BY loan_id) AS place FROM loans
)
SELECT {{last_fine_id}} + i AS fine_id, loan_id,
       ((250 + i * 7919 % 1000003 % 300) * 0.01)::DECIMAL(12, 2) AS amount,
       DATE '2024-02-01' AS issued_on, 'Seed fine ' || i AS reason, 'unpaid' AS status
FROM turns JOIN places ON place = (i - 1) % n + 1
