SELECT student_id, name, (SELECT count(*) FROM loans WHERE loans.student_id = students.student_id) AS loans_count
FROM students
WHERE loans_count >= 2
ORDER BY loans_count DESC, name, student_id
