WITH readable AS (
    SELECT line_id, map(list(name), list(value)) AS v FROM ({{import_members}}) GROUP BY line_id HAVING bool_and(fits)
)
SELECT line_id, table_name, v IS NOT NULL AS readable,
       v['student_id']::BIGINT AS student_id, v['book_id']::BIGINT AS book_id,
       v['librarian_id']::BIGINT AS librarian_id, v['loan_id']::BIGINT AS loan_id, v['fine_id']::BIGINT AS fine_id,
       v['name'] AS name, v['major'] AS major, v['email'] AS email, v['year_of_study']::INT AS year_of_study,
       v['title'] AS title, v['author'] AS author, v['category'] AS category,
       v['publication_year']::INT AS publication_year, v['image_url'] AS image_url, v['shift'] AS shift,
       v['checked_out_by']::BIGINT AS checked_out_by, v['borrowed_on']::DATE AS borrowed_on,
       v['due_on']::DATE AS due_on, v['returned_on']::DATE AS returned_on, v['amount']::DECIMAL(12, 2) AS amount,
       v['issued_on']::DATE AS issued_on, v['reason'] AS reason, v['status'] AS status
FROM (SELECT DISTINCT line_id, table_name FROM import_rows) LEFT JOIN readable USING (line_id)
