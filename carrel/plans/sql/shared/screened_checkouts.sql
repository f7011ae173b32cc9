-- The distinct checkout requests, with the fault, if any, that refuses them whatever other loans there are.
SELECT DISTINCT *,
       CASE WHEN student_id IS NULL OR book_id IS NULL OR due_on IS NULL
                 OR due_on < coalesce(borrowed_on, DATE '2024-02-01') THEN 'invalid'
            WHEN student_id NOT IN (SELECT student_id FROM students)
                 OR book_id NOT IN (SELECT book_id FROM books)
                 OR (librarian_id IS NOT NULL AND librarian_id NOT IN (SELECT librarian_id FROM librarians))
                 THEN 'missing_parent' END AS fault
FROM desk_requests
WHERE kind = 'checkout'
