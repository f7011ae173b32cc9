"""Graph analytics on students and the books they borrow."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carrel.operators.communities import bipartite_communities
from carrel.operators.cooccurrence import find_overlapping_items
from carrel.operators.graphs import bipartite_k_core, page_rank
from carrel.operators.joins import lookup
from carrel.operators.ordering import with_previous_row
from carrel.scratch import materialize


def valid_loans(loans: DataFrame, students: DataFrame, books: DataFrame) -> DataFrame:
    """Return the loans whose student and book both exist."""
    return loans.join(students, "student_id", "left_semi").join(
        books, "book_id", "left_semi"
    )


def get_student_book_pairs(
    loans: DataFrame, students: DataFrame, books: DataFrame
) -> DataFrame:
    """Return the distinct (student, book) pairs from loans whose student and book both exist."""
    return valid_loans(
        loans.select("student_id", "book_id").distinct(), students, books
    )


def build_borrowing_edges(
    loans: DataFrame, students: DataFrame, books: DataFrame
) -> DataFrame:
    """Materialize the student-book pairs as bipartite graph edges from ``member`` to ``item``."""
    return materialize(
        get_student_book_pairs(loans, students, books).selectExpr(
            "student_id AS member", "book_id AS item"
        )
    )


def co_borrowed_books(
    loans: DataFrame, students: DataFrame, books: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Find book pairs with at least ``min_shared`` common borrowers, and the fraction of borrowers they share."""
    return find_overlapping_items(
        build_borrowing_edges(loans, students, books), min_shared
    ).selectExpr("item_a AS book_a", "item_b AS book_b", "shared", "similarity")


def read_next_rank(
    loans: DataFrame, students: DataFrame, books: DataFrame
) -> DataFrame:
    """Compute each book's PageRank, with an edge from each book a student borrowed to the one they borrowed next."""
    loan_history = valid_loans(loans, students, books).select(
        "student_id", "borrowed_on", "loan_id", "book_id"
    )
    edges = materialize(
        with_previous_row(
            loan_history, ["student_id"], ["borrowed_on", "loan_id"], "book_id"
        )
        .filter("previous.book_id != book_id")
        .groupBy(expr("previous.book_id AS source"), expr("book_id AS target"))
        .agg(expr("count(*) AS weight"))
    )
    in_weights = edges.groupBy(expr("target AS node")).agg(
        expr("sum(weight) AS in_weight")
    )
    return (
        page_rank(books.selectExpr("book_id AS node"), edges)
        .join(in_weights, "node", "left")
        .selectExpr("node AS book_id", "score", "coalesce(in_weight, 0) AS in_weight")
    )


def borrowing_core(
    loans: DataFrame, students: DataFrame, books: DataFrame, min_partners: int = 5
) -> DataFrame:
    """Find the k-core: the largest subgraph where every student and book has at least ``min_partners`` neighbors."""
    return (
        bipartite_k_core(get_student_book_pairs(loans, students, books), min_partners)
        .selectExpr(
            "stack(2, 'student', student_id, 'book', book_id) AS (member_type, member_id)"
        )
        .groupBy("member_type", "member_id")
        .agg(expr("count(*) AS partners"))
    )


def reading_communities(
    loans: DataFrame, students: DataFrame, books: DataFrame
) -> DataFrame:
    """Assign every student and book with a loan to a community in the borrowing graph.

    ``community_id`` is the id of the community's seed student. ``partners`` is a member's degree (its number of
    distinct books or borrowers), and ``loyalty`` is the fraction of those neighbors in the same community.
    """
    members = materialize(
        bipartite_communities(build_borrowing_edges(loans, students, books))
        .selectExpr(
            "member_community = item_community AS inside",
            "stack(2, 'student', member, member_community, 'book', item, item_community)"
            " AS (member_type, member_id, community_id)",
        )
        .groupBy("member_type", "member_id", "community_id")
        .agg(
            expr("count(*) AS partners"), expr("count_if(inside) / count(*) AS loyalty")
        )
    )
    community_sizes = members.groupBy("community_id").agg(
        expr("count_if(member_type = 'student') AS community_students"),
        expr("count_if(member_type = 'book') AS community_books"),
    )
    return lookup(members, community_sizes, "community_id").select(
        *members.columns, "community_students", "community_books"
    )
