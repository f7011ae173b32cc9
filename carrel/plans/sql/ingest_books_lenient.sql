SELECT * EXCLUDE (route) FROM ({{single_book_verdicts}}) WHERE route = 'lenient'
