SELECT 'BEFORE UPDATE' AS stage, fine_id, status
FROM fines
QUALIFY fine_id = min(fine_id) FILTER (status = 'unpaid') OVER ()
