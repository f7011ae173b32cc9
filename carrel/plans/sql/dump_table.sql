FROM fines
ORDER BY fine_id
