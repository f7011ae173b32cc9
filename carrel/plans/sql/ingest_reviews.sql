WITH documents AS (
    SELECT DISTINCT request_id, received_at, {{parsed_body}} AS document FROM review_requests WHERE kind = 'add'
), members AS (
    SELECT *, document -> 'rating' AS stars,
           [CASE WHEN regexp_full_match((document -> 'book_id')::VARCHAR, '-?[1-9][0-9]*(\.0)?')
                 THEN to_json(replace(document ->> 'book_id', '.0', '')) ELSE document -> 'book_id' END,
            document -> 'book_title', document -> 'reviewer', document -> 'text'] AS texts,
           [regexp_replace(CASE json_type(m) WHEN 'VARCHAR' THEN m ->> '$' ELSE '' END, {{blanks}})
            FOR m IN texts] AS clean
    FROM documents
), typed AS (
    SELECT request_id, received_at, clean[1] AS book_id, clean[2] AS title, clean[3] AS reviewer, clean[4] AS text,
           (json_type(document) <> 'OBJECT' AND document::VARCHAR NOT IN {{empty_values}})
               OR len([m FOR m IN texts IF json_type(m) <> 'VARCHAR' AND m::VARCHAR NOT IN {{empty_values}}]) > 0
               AS mistyped,
           coalesce(json_type(stars), 'NULL') AS rating_kind,
           CASE WHEN rating_kind = 'BOOLEAN' THEN (stars::VARCHAR = 'true')::INT
                WHEN rating_kind = 'VARCHAR'
                     THEN TRY_CAST(regexp_extract(regexp_replace(stars ->> '$', {{blanks}}), '^[+-]?[0-9]+$') AS DOUBLE)
                ELSE trunc(TRY_CAST(stars::VARCHAR AS DOUBLE)) END AS rating
    FROM members
), judged AS (
    SELECT *, CASE WHEN mistyped THEN 'bad type'
                   WHEN book_id IS NULL OR reviewer = '' OR rating_kind = 'NULL'
                        THEN 'book_title/book_id, reviewer, and rating are required'
                   WHEN rating IS NULL THEN 'rating must be an integer'
                   WHEN rating < 1 OR rating > 5 THEN 'rating must be between 1 and 5' END AS error
    FROM ({{with_resolved_book}})
)
SELECT request_id, error FROM judged WHERE error IS NOT NULL
UNION ALL BY NAME
SELECT request_id,
       printf('%08x', epoch_us(received_at) // 1000000) || lpad(lower(hex(request_id)), 16, '0') AS review_id,
       book_id, reviewer, text, rating::INT AS rating, received_at AS created_at
FROM judged
WHERE error IS NULL
