WITH queue AS (SELECT DISTINCT * FROM desk_requests), stored AS (
    SELECT *, (SELECT min(seq) FROM queue WHERE kind = 'return' AND queue.loan_id = loans.loan_id) AS first_return
    FROM loans
), checkouts AS (
    SELECT *, EXISTS (FROM stored s WHERE s.book_id = c.book_id AND s.returned_on IS NULL
                                      AND (s.first_return IS NULL OR s.first_return > c.seq)) AS still_out
    FROM ({{screened_checkouts}}) c
), judged AS (
    SELECT seq, kind,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN still_out OR EXISTS (FROM checkouts e WHERE e.book_id = c.book_id AND e.seq < c.seq
                                          AND e.fault IS NULL AND NOT e.still_out AND e.returned_on IS NULL)
                     THEN 'book_on_loan'
                ELSE 'applied' END AS outcome
    FROM checkouts c
    UNION ALL
    SELECT seq, kind,
           CASE WHEN s.loan_id IS NULL THEN 'not_found'
                WHEN kind = 'return' AND s.returned_on IS NULL AND first_return = seq THEN 'applied'
                WHEN kind = 'late_fee'
                     AND coalesce(s.returned_on, CASE WHEN first_return < seq THEN DATE '2024-02-01' END) > s.due_on
                     THEN 'applied'
                ELSE 'unchanged' END
    FROM queue LEFT JOIN stored s ON s.loan_id = queue.loan_id
    WHERE kind IN ('return', 'late_fee')
    UNION ALL
    SELECT seq, kind,
           CASE WHEN status IS NULL THEN 'not_found'
                WHEN status = 'unpaid' AND seq = min(seq) OVER (PARTITION BY fine_id) THEN 'applied'
                ELSE 'unchanged' END
    FROM queue LEFT JOIN fines USING (fine_id)
    WHERE kind = 'pay'
)
SELECT *, CASE WHEN outcome = 'applied' THEN
              CASE kind WHEN 'checkout' THEN (SELECT coalesce(max(loan_id), 0) FROM loans)
                        WHEN 'late_fee' THEN {{last_fine_id}} END
              + row_number() OVER (PARTITION BY kind, outcome ORDER BY seq)
          END AS new_id
FROM judged
