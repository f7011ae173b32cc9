SELECT student_id, email, translate(regexp_replace(email, {{blanks}}), {{ascii_cases}}) AS mailbox,
       min(student_id) OVER (PARTITION BY mailbox) AS keep_id, count(*) OVER (PARTITION BY mailbox) AS accounts,
       (SELECT count(*) FROM loans WHERE loans.student_id = students.student_id AND returned_on IS NULL) AS open_loans
FROM students
QUALIFY accounts > 1
