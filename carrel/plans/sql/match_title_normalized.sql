SELECT title, book_id FROM ({{title_match_candidates}}) WHERE tier = 3 AND candidates > 0
