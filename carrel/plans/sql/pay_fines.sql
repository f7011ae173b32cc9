SELECT fine_id, 'UPDATED' AS stage, 'paid' AS status, amount
FROM fines
WHERE fines.status = 'unpaid' AND fine_id IN (SELECT fine_id FROM desk_requests WHERE kind = 'pay')
