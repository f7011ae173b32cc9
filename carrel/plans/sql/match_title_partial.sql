SELECT title, book_id FROM ({{title_match_candidates}}) WHERE tier = 2 AND candidates > 0
