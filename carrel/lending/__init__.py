"""DataFrame transformations for students, books, librarians, loans and fines: business rules, updates and reports."""
