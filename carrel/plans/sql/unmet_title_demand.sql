WITH unmet AS (
    SELECT *, regexp_replace(lower(title), '[^a-z0-9]', '', 'g') AS title_key,
           count(*) OVER (PARTITION BY title) AS asked
    FROM ({{resolved_lookups}})
    WHERE book_id IS NULL
)
SELECT title_key, first(title ORDER BY asked DESC, title) AS title, count(*) AS requests,
       count(DISTINCT title) AS spellings, min(received_at) AS first_asked, max(received_at) AS last_asked
FROM unmet
WHERE title_key <> ''
GROUP BY title_key
