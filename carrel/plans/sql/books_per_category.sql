SELECT category, count(*) AS num_books FROM books GROUP BY ALL
ORDER BY num_books DESC, category NULLS FIRST
