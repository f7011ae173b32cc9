SELECT line_id, table_name, name AS column_name, value
FROM ({{import_members}})
QUALIFY bool_and(fits) OVER (PARTITION BY line_id) AND omitted AND value IS NOT NULL
