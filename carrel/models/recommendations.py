"""Book recommendations based on communities of books borrowed by the same students.

All loans are used and no book pairs are generated, so the cost is linear in the number of loans.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, lit

from carrel.lending.networks import build_borrowing_edges
from carrel.operators.communities import bipartite_communities
from carrel.operators.joins import fan_out, lookup, union_all
from carrel.operators.ordering import (
    with_row_numbers,
    with_running_sums,
    top_n_per_group,
)
from carrel.scratch import write_scratch

# Smoothing prior added to each community's loan total to down-weight very small communities.
PRIOR_LOANS = 10


def recommend_books(
    loans: DataFrame, students: DataFrame, books: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` unread books for each stored student with loans of stored books.

    A book's ``score`` is its share of the loans within its community, multiplied by the number of that
    community's books the student has read. Remaining slots fall back to the most popular books, with negative scores.
    """
    history = bipartite_communities(
        build_borrowing_edges(loans, students, books)
    ).selectExpr(
        "member AS student_id",
        "item AS book_id",
        "item_community AS community",
        "member_community = community AS own",
    )
    reader_counts = history.groupBy("book_id").agg(expr("count(*) AS readers"))
    catalog = books.select("book_id").join(reader_counts, "book_id", "left")
    popularity = write_scratch(
        with_row_numbers(catalog, [desc_nulls_last("readers"), "book_id"], "place")
    )

    # If a student has read n books in a ranking, its top n + count entries contain enough unread candidates.
    def explode_candidate_ranks(*group_cols: str) -> DataFrame:
        return fan_out(
            history.groupBy("student_id", *group_cols).count(),
            "student_id",
            col("count") + count,
            "place",
        )

    by_community = explode_candidate_ranks("community").join(
        _rank_books_by_community(history), ["community", "place"]
    )
    by_popularity = explode_candidate_ranks().join(popularity, "place")
    unread = (
        union_all(
            [
                by_community.selectExpr(
                    "student_id", "book_id", "count * share AS score"
                ),
                by_popularity.selectExpr(
                    "student_id", "book_id", "-double(place) AS score"
                ),
                history.selectExpr("student_id", "book_id", "true AS read"),
            ]
        )
        .groupBy("student_id", "book_id")
        .agg(expr("max(score) AS score"), expr("any(read) AS read"))
        .filter("read IS NULL")
    )
    top_books = top_n_per_group(
        unread, ["student_id"], [desc("score"), "book_id"], count
    )
    return top_books.select("student_id", "position", "book_id", "score")


def _rank_books_by_community(history: DataFrame) -> DataFrame:
    """Compute each book's ``share`` of the loans within its ``community``, and its rank (``place``) by that share."""
    reader_counts = write_scratch(
        history.filter("own")
        .groupBy("community", "book_id")
        .agg(expr("count(*) AS readers"))
    )
    totals = reader_counts.groupBy("community").agg(
        expr(f"sum(readers) + {PRIOR_LOANS} AS total")
    )
    shares = lookup(reader_counts, totals, "community").selectExpr(
        "community", "book_id", "readers / total AS share"
    )
    return write_scratch(
        with_running_sums(
            shares, ["community"], [desc("share"), "book_id"], place=lit(1)
        )
    )
