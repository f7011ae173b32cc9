SELECT payload_id,
       CASE WHEN not_a_list THEN 'Expected a JSON list of book objects' WHEN void THEN 'bad type' END AS error,
       count(position) AS items, count(*) FILTER (complete AND NOT void) AS inserted
FROM ({{submitted_books}})
WHERE route = 'bulk'
GROUP BY 1, 2
