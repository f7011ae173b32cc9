-- One row per submitted item, or a row without position for a payload that has none.
WITH documents AS (
    SELECT DISTINCT payload_id, route, {{parsed_body}} AS document FROM book_payloads
), listed AS (
    SELECT payload_id, route,
           coalesce(document::VARCHAR IN {{empty_values}}, true) AS empty,
           CASE WHEN route <> 'bulk' THEN [CASE WHEN empty THEN '{}'::JSON ELSE document END]
                WHEN empty THEN []
                WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM documents
), items AS (
    SELECT payload_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS position FROM listed
), fields AS (
    SELECT payload_id, position,
           [item -> 'title', item -> 'publication_year', item -> 'author', item -> 'image_url'] AS members,
           [nullif(regexp_replace(CASE json_type(m) WHEN 'VARCHAR' THEN m ->> '$' END, {{blanks}}), '')
            FOR m IN members] AS clean,
           json_type(item) <> 'OBJECT'
               OR len([m FOR m IN members IF json_type(m) <> 'VARCHAR' AND m::VARCHAR NOT IN {{empty_values}}]) > 0
               AS mistyped
    FROM items
)
SELECT payload_id, route, position, items IS NULL AS not_a_list,
       coalesce(bool_or(mistyped) OVER (PARTITION BY payload_id), false) AS void,
       clean[1] AS title, clean[2] AS publication_year, clean[3] AS author, clean[4] AS image_url,
       title IS NOT NULL AND (route = 'lenient' OR (author IS NOT NULL AND image_url IS NOT NULL)) AS complete
FROM listed LEFT JOIN fields USING (payload_id)
