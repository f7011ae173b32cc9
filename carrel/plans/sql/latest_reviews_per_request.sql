SELECT * EXCLUDE (has_book) FROM ({{review_answers}})
