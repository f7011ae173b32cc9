SELECT depth::INT AS depth,
       CASE WHEN depth >= 1 THEN date_trunc('month', borrowed_on)::DATE END AS month,
       CASE WHEN depth >= 2 THEN category END AS category,
       CASE WHEN depth >= 3 THEN shift END AS shift,
       count(*) AS loans_count, count(DISTINCT student_id) AS borrowers,
       count(*) FILTER (returned_on > due_on) AS late_returns,
       avg(returned_on - borrowed_on) FILTER (returned_on >= borrowed_on) AS mean_days_out
FROM loans LEFT JOIN books USING (book_id) LEFT JOIN librarians ON librarian_id = checked_out_by, range(4) levels(depth)
GROUP BY 1, 2, 3, 4
