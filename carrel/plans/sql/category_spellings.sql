WITH spellings AS (
    SELECT category, translate(regexp_replace(category, {{blanks}}), {{ascii_cases}}) AS plain, count(*) AS num_books
    FROM books
    GROUP BY category
)
SELECT category, first(category) OVER (PARTITION BY plain ORDER BY num_books DESC, category) AS usual_spelling,
       num_books
FROM spellings
WHERE plain <> ''
QUALIFY category <> usual_spelling
