SELECT line_id, unnest(broken) AS rule, table_name FROM ({{checked_lines}}) WHERE readable
