SELECT loan_id, {{last_fine_id}} + row_number() OVER (ORDER BY turn, loan_id) AS fine_id,
       amount, issued_on, reason, status
FROM ({{lateness_charges}})
