SELECT this.loan_id, this.book_id, this.borrowed_on, earlier.loan_id AS blocking_loan_id,
       this.returned_on IS NULL AND earlier.returned_on IS NULL AS both_open
FROM loans this JOIN loans earlier USING (book_id)
WHERE (earlier.borrowed_on, earlier.loan_id) < (this.borrowed_on, this.loan_id)
  AND (earlier.returned_on IS NULL OR earlier.returned_on > this.borrowed_on)
QUALIFY row_number() OVER (PARTITION BY this.loan_id ORDER BY earlier.returned_on DESC NULLS FIRST, earlier.loan_id) = 1
