WITH documents AS (
    SELECT DISTINCT payload_id, {{parsed_body}} AS document FROM book_payloads
), items AS (
    SELECT payload_id, generate_subscripts(json_extract(document, '$[*]'), 1)::INT AS position,
           unnest(json_extract(document, '$[*]')) AS item
    FROM documents
    UNION ALL
    SELECT payload_id, 0, document FROM documents WHERE coalesce(json_array_length(document), 0) = 0
)
SELECT payload_id, position,
       CASE coalesce(json_type(item), '') WHEN '' THEN 'malformed' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END
           AS json_type,
       CASE json_type(item) WHEN 'OBJECT' THEN list_sort(list_distinct(json_keys(item))) END AS members,
       CASE json_type(item -> 'title') WHEN 'VARCHAR' THEN item ->> 'title' END AS title,
       CASE json_type(item -> 'author') WHEN 'VARCHAR' THEN item ->> 'author' END AS author,
       CASE json_type(item -> 'image_url') WHEN 'VARCHAR' THEN item ->> 'image_url' END AS image_url,
       CASE json_type(item -> 'publication_year') WHEN 'VARCHAR' THEN item ->> 'publication_year' END
           AS publication_year
FROM items
