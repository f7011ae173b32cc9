-- Each step keeps the lines that pass one more check. A line's verdict is the check after its last step.
WITH lines AS MATERIALIZED ({{checked_lines}}),
valid AS (FROM lines WHERE readable AND len(broken) = 0),
new_roots AS (
    FROM valid WHERE table_name NOT IN ('loans', 'fines')
    QUALIFY line_id = min(line_id) OVER (PARTITION BY table_name, row_id)
),
roots AS (FROM new_roots QUALIFY email IS NULL OR line_id = min(line_id) OVER (PARTITION BY table_name, email)),
linked_loans AS (
    FROM valid
    WHERE table_name = 'loans'
      AND student_id IN (SELECT row_id FROM roots WHERE table_name = 'students')
      AND book_id IN (SELECT row_id FROM roots WHERE table_name = 'books')
      AND (checked_out_by IS NULL OR checked_out_by IN (SELECT row_id FROM roots WHERE table_name = 'librarians'))
),
new_loans AS (FROM linked_loans QUALIFY line_id = min(line_id) OVER (PARTITION BY row_id)),
free_loans AS (
    FROM new_loans this
    WHERE NOT EXISTS (FROM new_loans e
                      WHERE e.book_id = this.book_id AND e.line_id < this.line_id AND e.returned_on IS NULL)
),
linked_fines AS (FROM valid WHERE table_name = 'fines' AND loan_id IN (SELECT row_id FROM free_loans)),
new_fines AS (FROM linked_fines QUALIFY line_id = min(line_id) OVER (PARTITION BY row_id)),
judged AS (
    SELECT line_id, table_name, row_id,
           CASE WHEN NOT readable THEN 'unreadable'
                WHEN len(broken) > 0 THEN 'row_rule'
                WHEN line_id IN (SELECT line_id FROM (FROM roots UNION ALL FROM free_loans UNION ALL FROM new_fines))
                     THEN 'loaded'
                WHEN line_id IN (SELECT line_id FROM new_loans) THEN 'book_on_loan'
                WHEN line_id IN (SELECT line_id FROM new_roots) THEN 'duplicate_email'
                WHEN table_name IN ('loans', 'fines')
                     AND line_id NOT IN (SELECT line_id FROM (FROM linked_loans UNION ALL FROM linked_fines))
                     THEN 'missing_parent'
                ELSE 'duplicate_id' END AS verdict
    FROM lines
)
SELECT line_id, table_name, verdict, CASE WHEN verdict = 'loaded' THEN row_id END AS row_id FROM judged
