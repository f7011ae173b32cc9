(SELECT coalesce(max(fine_id), 0) FROM fines)
