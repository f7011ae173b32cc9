-- The relation "typed", whose book_id and title are stripped and never null, with its book resolved.
SELECT typed.* REPLACE (coalesce(nullif(typed.book_id, ''), pick.book_id::VARCHAR) AS book_id),
       CASE WHEN typed.book_id <> '' THEN 0 ELSE pick.tier END AS match_tier
FROM typed
LEFT JOIN (
    SELECT * FROM ({{title_matches}})
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY tier, place, book_id) = 1
) pick ON pick.title = typed.title
