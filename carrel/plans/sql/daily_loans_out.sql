WITH days AS (
    SELECT unnest(generate_series(min(borrowed_on), DATE '2024-02-01', INTERVAL 1 DAY))::DATE AS day FROM loans
), states AS (
    SELECT day, category, borrowed_on, due_on, borrowed_on <= day AND coalesce(returned_on > day, true) AS is_out
    FROM loans LEFT JOIN books USING (book_id), days
)
SELECT day, category, count(*) FILTER (borrowed_on = day) AS checkouts, count(*) FILTER (is_out) AS loans_out,
       count(*) FILTER (is_out AND due_on < day) AS overdue
FROM states
GROUP BY day, category
