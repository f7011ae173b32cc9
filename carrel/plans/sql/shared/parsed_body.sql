CASE WHEN json_valid(body) THEN json(body) END
