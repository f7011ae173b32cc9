SELECT * REPLACE (row_number() OVER (ORDER BY position) AS position)
FROM ({{list_books}})
WHERE translate(title, {{ascii_cases}}) LIKE '%tr_n%' OR translate(author, {{ascii_cases}}) LIKE '%tr_n%'
ORDER BY position
