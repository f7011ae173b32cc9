"""Jobs that list and search the catalog and analyze visitor searches."""

from pyspark.sql import DataFrame, SparkSession

from carrel.catalog import demand, directory, search, titles
from carrel.sources.exports import export_json
from carrel.sources.tables import (
    scan_with_stored_schema,
    scan_lookups,
    scan_table,
    scan_tables,
)

# Routes whose requests reference a book by ID or title.
_BOOK_ROUTES = ("reviews", "average")

# Default search term. Demonstrates case-insensitive matching, whitespace trimming and wildcards.
EXAMPLE_TERM = " Tr_N "


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_with_stored_schema(spark, data_dir, "books")


def list_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog as JSON Lines, sorted by title, and return it."""
    listing_df = search.list_books(_books(spark, data_dir))
    export_json(spark, {"book_list": listing_df}, output_dir)
    return listing_df


def search_books(
    spark: SparkSession, data_dir: str, term: str = EXAMPLE_TERM
) -> DataFrame:
    """Return books whose title or author contains ``term``, treating _ and % as wildcards."""
    return search.search_books(_books(spark, data_dir), term)


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged search and return its hit count and first result."""
    return search.resolve_search_requests(
        scan_lookups(spark, data_dir, ["search"], "q"), _books(spark, data_dir)
    )


def resolve_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a book and report which match tier found it."""
    requests_df = scan_lookups(spark, data_dir, _BOOK_ROUTES, "book_id", "title")
    return titles.resolve_titles(requests_df, _books(spark, data_dir)).drop("title")


def match_title_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each requested title to an equal catalog title. Unmatched titles are dropped."""
    return titles.match_title_exact(
        scan_table(spark, data_dir, "lookup_requests"), _books(spark, data_dir)
    )


def match_title_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each requested title to the first catalog title that contains it. Unmatched titles are dropped."""
    return titles.match_title_partial(
        scan_table(spark, data_dir, "lookup_requests"), _books(spark, data_dir)
    )


def match_title_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each requested title to a catalog title that contains it, ignoring spaces and punctuation."""
    return titles.match_title_normalized(
        scan_table(spark, data_dir, "lookup_requests"), _books(spark, data_dir)
    )


def title_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate books per match tier for each requested title, to identify ambiguous titles."""
    return titles.title_match_candidates(
        scan_table(spark, data_dir, "lookup_requests"), _books(spark, data_dir)
    )


def unmet_title_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requested titles with no catalog match, as purchase suggestions."""
    requests_df = scan_lookups(
        spark, data_dir, _BOOK_ROUTES, "book_id", "title", "received_at"
    )
    return demand.unmet_title_demand(requests_df, _books(spark, data_dir))


def suggest_titles(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Suggest books for misspelled titles using fuzzy matching."""
    requests_df = scan_lookups(spark, data_dir, _BOOK_ROUTES, "book_id", "title")
    return demand.suggest_titles(requests_df, _books(spark, data_dir), threshold)


def approx_popular_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top search terms. Includes every term with at least 1% of searches and none below 0.5%."""
    return demand.find_popular_searches(scan_lookups(spark, data_dir, ["search"], "q"))


def author_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List authors with their book counts, publication years, categories and loans."""
    return directory.author_directory(**scan_tables(spark, data_dir, "books", "loans"))


def duplicate_book_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalog entries that are copies or editions of the same work."""
    return directory.duplicate_book_clusters(_books(spark, data_dir))


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one category into several in reports."""
    return directory.find_category_spelling_variants(_books(spark, data_dir))
