WITH screened AS ({{screened_checkouts}}), judged AS (
    SELECT seq, book_id,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN book_id IN (SELECT book_id FROM loans WHERE returned_on IS NULL)
                     OR EXISTS (FROM screened e WHERE e.book_id = c.book_id AND e.seq < c.seq
                                                  AND e.fault IS NULL AND e.returned_on IS NULL) THEN 'book_on_loan'
                ELSE 'applied' END AS outcome
    FROM screened c
)
SELECT *, CASE WHEN outcome = 'applied'
               THEN (SELECT coalesce(max(loan_id), 0) FROM loans)
                    + row_number() OVER (PARTITION BY outcome ORDER BY seq)
          END AS loan_id
FROM judged
