-- Every book that each title of the relation "typed" matches in each tier, with its place in that tier.
WITH asked AS (
    SELECT DISTINCT title,
           translate(title, {{ascii_cases}}) AS folded,
           regexp_replace(lower(title), '[^a-z0-9]', '', 'g') AS bare
    FROM typed
    WHERE title <> ''
), shelved AS (
    SELECT book_id,
           translate(title, {{ascii_cases}}) AS folded,
           regexp_replace(lower(title), '[^a-z0-9]', '', 'g') AS bare
    FROM books
)
SELECT title, 1 AS tier, '' AS place, book_id FROM asked a JOIN shelved s ON s.folded = a.folded
UNION ALL
SELECT title, 2, s.folded, book_id FROM asked a JOIN shelved s ON s.folded LIKE '%' || a.folded || '%'
UNION ALL
SELECT title, 3, '', book_id FROM asked a JOIN shelved s ON a.bare <> '' AND contains(s.bare, a.bare)
