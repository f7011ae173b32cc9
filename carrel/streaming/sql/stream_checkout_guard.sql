SELECT judged.book_id, count(*) FILTER (outcome = 'applied') AS accepted,
       count(*) FILTER (outcome = 'book_on_loan') AS refused,
       min(seq) FILTER (outcome = 'applied' AND returned_on IS NULL) AS holder_seq,
       min(student_id) FILTER (outcome = 'applied' AND returned_on IS NULL) AS holder_student_id
FROM ({{admit_checkouts}}) judged JOIN (SELECT DISTINCT * FROM desk_requests) USING (seq)
WHERE outcome IN ('applied', 'book_on_loan')
GROUP BY judged.book_id
