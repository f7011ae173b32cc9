WITH visits AS (
    SELECT student_id, date_trunc('month', borrowed_on)::DATE AS month,
           date_trunc('month', min(borrowed_on) OVER (PARTITION BY student_id))::DATE AS cohort
    FROM loans SEMI JOIN students USING (student_id)
), cohorts AS (
    SELECT cohort, count(DISTINCT student_id) AS cohort_size FROM visits GROUP BY cohort
)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, count(DISTINCT student_id) AS borrowers,
       cohort_size, borrowers / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort)
GROUP BY cohort, month, cohort_size
