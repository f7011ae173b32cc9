WITH authored AS (
    SELECT * REPLACE (regexp_replace(author, {{blanks}}) AS author),
           (SELECT count(*) FROM loans WHERE loans.book_id = books.book_id) AS lent
    FROM books
)
SELECT author, count(*) AS num_books, count(DISTINCT title) AS num_titles, min(publication_year) AS first_year,
       max(publication_year) AS last_year, list_sort(list_distinct(list(category))) AS categories,
       sum(lent)::BIGINT AS loans_count
FROM authored
WHERE author <> ''
GROUP BY author
