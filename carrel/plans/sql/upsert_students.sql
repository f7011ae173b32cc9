WITH latest AS (
    SELECT line_id, student_id, name, major, email, year_of_study
    FROM ({{checked_lines}})
    WHERE table_name = 'students' AND readable AND len(broken) = 0
    QUALIFY line_id = max(line_id) OVER (PARTITION BY student_id)
), incoming AS (
    SELECT * EXCLUDE (line_id)
    FROM latest
    WHERE NOT EXISTS (FROM students s WHERE s.email = latest.email AND s.student_id <> latest.student_id)
    QUALIFY line_id = min(line_id) OVER (PARTITION BY email)
), changed AS (FROM incoming EXCEPT FROM students)
SELECT *, CASE WHEN student_id IN (SELECT student_id FROM students) THEN 'updated' ELSE 'inserted' END AS change
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM students ANTI JOIN changed USING (student_id)
