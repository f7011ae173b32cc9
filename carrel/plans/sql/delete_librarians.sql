WITH removed AS (
    SELECT librarian_id FROM librarians INTERSECT SELECT librarian_id FROM desk_requests WHERE kind = 'delete_librarian'
)
SELECT loan_id, nullif(checked_out_by, librarian_id) AS checked_out_by, librarian_id IS NOT NULL AS cleared
FROM loans LEFT JOIN removed ON librarian_id = checked_out_by
