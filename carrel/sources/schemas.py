"""Schemas for all tables and feeds. The first column of each is its primary key."""

COLUMNS: dict[str, dict[str, str]] = {
    "students": {
        "student_id": "bigint",
        "name": "string",
        "major": "string",
        "email": "string",
        "year_of_study": "int",
    },
    "books": {
        "book_id": "bigint",
        "title": "string",
        "author": "string",
        "category": "string",
        "publication_year": "int",
        "image_url": "string",
    },
    "librarians": {
        "librarian_id": "bigint",
        "name": "string",
        "email": "string",
        "shift": "string",
    },
    "loans": {
        "loan_id": "bigint",
        "student_id": "bigint",
        "book_id": "bigint",
        "checked_out_by": "bigint",
        "borrowed_on": "date",
        "due_on": "date",
        "returned_on": "date",
    },
    "fines": {
        "fine_id": "bigint",
        "loan_id": "bigint",
        "amount": "decimal(12,2)",
        "issued_on": "date",
        "reason": "string",
        "status": "string",
    },
    "catalog": {
        "book_id": "bigint",
        "title": "string",
        "publication_year": "string",
        "author": "string",
        "image_url": "string",
    },
    "reviews": {
        "review_id": "string",
        "book_id": "string",
        "reviewer": "string",
        "text": "string",
        "rating": "int",
        "created_at": "timestamp_ntz",
    },
    "book_payloads": {
        "payload_id": "bigint",
        "route": "string",
        "body": "string",
        "received_at": "timestamp_ntz",
    },
    "review_requests": {
        "request_id": "bigint",
        "kind": "string",
        "body": "string",
        "review_id": "string",
        "received_at": "timestamp_ntz",
    },
    "lookup_requests": {
        "request_id": "bigint",
        "route": "string",
        "q": "string",
        "book_id": "string",
        "title": "string",
        "row_limit": "string",
        "min_reviews": "string",
        "received_at": "timestamp_ntz",
    },
    "desk_requests": {
        "seq": "bigint",
        "kind": "string",
        "student_id": "bigint",
        "book_id": "bigint",
        "librarian_id": "bigint",
        "loan_id": "bigint",
        "fine_id": "bigint",
        "borrowed_on": "date",
        "due_on": "date",
        "returned_on": "date",
        "requested_at": "timestamp_ntz",
    },
    "import_rows": {"line_id": "bigint", "table_name": "string", "record": "string"},
    "handler_calls": {
        "call_id": "bigint",
        "function_name": "string",
        "elapsed_us": "bigint",
        "error": "string",
        "ended_at": "timestamp_ntz",
    },
}

# In foreign key dependency order: parent tables come before their children.
LENDING_TABLES = ("students", "books", "librarians", "loans", "fines")


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMNS[table].items()
    )


def key_of(table: str) -> str:
    """Return the name of the table's primary key column."""
    return next(iter(COLUMNS[table]))
