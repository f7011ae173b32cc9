WITH typed AS (SELECT DISTINCT regexp_replace(title, {{blanks}}) AS title FROM lookup_requests)
SELECT title, tier, count(book_id) AS candidates, first(book_id ORDER BY place, book_id) AS book_id
FROM (SELECT title, unnest([1, 2, 3]) AS tier FROM typed WHERE title <> '')
LEFT JOIN ({{title_matches}}) USING (title, tier)
GROUP BY title, tier
