-- One row per line with an object for a known table and column of that table: the member and its value as text.
WITH columns(table_name, names) AS (
    VALUES ('students', ['student_id', 'name', 'major', 'email', 'year_of_study']),
           ('books', ['book_id', 'title', 'author', 'category', 'publication_year', 'image_url']),
           ('librarians', ['librarian_id', 'name', 'email', 'shift']),
           ('loans', ['loan_id', 'student_id', 'book_id', 'checked_out_by', 'borrowed_on', 'due_on', 'returned_on']),
           ('fines', ['fine_id', 'loan_id', 'amount', 'issued_on', 'reason', 'status'])
), records AS (
    SELECT line_id, table_name, {{parsed_body}} AS document, unnest(names) AS name
    FROM (SELECT DISTINCT line_id, table_name, record AS body FROM import_rows) JOIN columns USING (table_name)
), members AS (
    SELECT line_id, table_name, name, json_type(document -> name) AS kind, document ->> name AS text,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(text AS DECIMAL(38, 15)) END AS number
    FROM records
    WHERE json_type(document) = 'OBJECT'
)
SELECT line_id, table_name, name, kind IS NULL AS omitted,
       CASE WHEN kind IS NULL AND name IN ('borrowed_on', 'issued_on') THEN '2024-02-01'
            WHEN kind IS NULL AND name = 'status' THEN 'unpaid'
            WHEN ends_with(name, '_id') OR name = 'checked_out_by'
                 THEN CASE WHEN number = floor(number) THEN TRY_CAST(number AS BIGINT)::VARCHAR END
            WHEN contains(name, 'year') THEN CASE WHEN number = floor(number) THEN TRY_CAST(number AS INT)::VARCHAR END
            WHEN name = 'amount' THEN CASE WHEN abs(round(number, 2)) < 1e10 THEN round(number, 2)::VARCHAR END
            WHEN kind <> 'VARCHAR' THEN NULL
            WHEN ends_with(name, '_on')
                 THEN CASE WHEN len(text) = 10 AND TRY_CAST(text AS DATE)::VARCHAR = text THEN text END
            ELSE text END AS value,
       value IS NOT NULL OR coalesce(kind, 'NULL') = 'NULL' AS fits
FROM members
