SELECT student_id, name,
       (SELECT coalesce(sum(amount), 0) FROM fines JOIN loans USING (loan_id)
        WHERE status = 'unpaid' AND loans.student_id = students.student_id)::DECIMAL(22, 2) AS total_unpaid
FROM students
ORDER BY total_unpaid DESC, name, student_id
