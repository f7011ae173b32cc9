SELECT request_id, book_id, match_tier FROM ({{resolved_lookups}})
