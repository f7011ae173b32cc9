SELECT * FROM loans
