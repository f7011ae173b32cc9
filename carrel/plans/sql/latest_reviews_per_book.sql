SELECT * EXCLUDE (has_book) FROM ({{review_answers}}) WHERE has_book
