"""DataFrame transformations for the book catalog: submissions, search, title matching and duplicate detection."""
