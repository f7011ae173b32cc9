"""Catalog listing and search.

Search terms are stripped and lowercased, then matched against titles and authors with only A-Z lowercased.
``%`` and ``_`` in a term are wildcards. Results are in *title order*: by ASCII-lowercased title, then id.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from carrel.functions.text import ascii_lower, normalize_search_term
from carrel.operators.joins import lookup
from carrel.operators.ordering import with_row_numbers, with_sort_key
from carrel.operators.substring import contains_pattern, substring_join


def list_books(books: DataFrame) -> DataFrame:
    """Return all books in title order with their ``position``. A null author or cover becomes an empty string."""
    return with_row_numbers(
        books.drop("category"), [ascii_lower("title"), "book_id"], "position"
    ).selectExpr(
        "book_id",
        "position",
        "title",
        "publication_year",
        *(f"ifnull({name}, '') AS {name}" for name in ("author", "image_url")),
    )


def search_books(books: DataFrame, term: str) -> DataFrame:
    """List the books whose title or author contains the term. A blank term matches every book."""
    pattern = lit(term.strip().lower())
    return list_books(
        books.filter(
            contains_pattern(ascii_lower("title"), pattern)
            | contains_pattern(ascii_lower("author"), pattern)
        )
    )


def resolve_search_requests(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Replace each request's ``q`` with its normalized ``term``, its number of ``hits`` and its ``first_book_id``.

    Terms are deduplicated and books are grouped by title and author, so each is searched only once.
    """
    searches = requests.withColumn("term", normalize_search_term("q")).drop("q")
    grouped_books = books.groupBy(
        ascii_lower("title").alias("title"), ascii_lower("author").alias("author")
    ).agg(expr("min(book_id) AS book_id"), expr("count(*) AS copies"))
    search_fields = with_sort_key(
        grouped_books, ["title", "book_id"], "place"
    ).selectExpr(
        "title",
        "book_id",
        "place",
        "copies",
        "stack(2, true, title, false, author) AS (in_title, text)",
    )
    term_hits = (
        substring_join(searches.selectExpr("term AS pattern").distinct(), search_fields)
        .filter(col("in_title") | ~contains_pattern(col("title"), col("pattern")))
        .groupBy(expr("pattern AS term"))
        .agg(
            expr("sum(copies) AS hits"), expr("min_by(book_id, place) AS first_book_id")
        )
    )
    return lookup(searches, term_hits, "term").selectExpr(
        *searches.columns, "coalesce(hits, 0) AS hits", "first_book_id"
    )
