SELECT librarian_id, name, shift, (SELECT count(*) FROM loans WHERE checked_out_by = librarian_id) AS loans_processed
FROM librarians
ORDER BY loans_processed DESC, name, librarian_id
