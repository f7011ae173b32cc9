WITH RECURSIVE traits AS (
    SELECT book_id,
           nullif(regexp_replace(lower(title), '[^a-z0-9]', '', 'g'), '') AS title,
           nullif(regexp_replace(lower(author), '[^a-z0-9]', '', 'g'), '') AS author,
           CASE WHEN regexp_replace(image_url, {{blanks}}) <> ''
                THEN nullif(image_url, 'https://covers.example/none.png') END AS cover
    FROM books
), links AS (
    SELECT a.book_id AS one, b.book_id AS other FROM traits a JOIN traits b USING (title, author)
    UNION
    SELECT a.book_id, b.book_id FROM traits a JOIN traits b USING (cover)
), reached(book_id, other) AS (
    SELECT book_id, book_id FROM books
    UNION
    SELECT book_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT book_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY book_id
