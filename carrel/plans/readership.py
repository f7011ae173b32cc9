"""Readership analytics jobs: related books, rankings, communities and audience sizes."""

from pyspark.sql import DataFrame, SparkSession

from carrel.lending import audiences, networks
from carrel.sources.store import TableStore
from carrel.sources.tables import scan_tables


def _read_network_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return scan_tables(spark, data_dir, "loans", "students", "books")


def co_borrowed_books(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find book pairs with at least ``min_shared`` borrowers in common, for "also borrowed" recommendations."""
    return networks.co_borrowed_books(
        **_read_network_tables(spark, data_dir), min_shared=min_shared
    )


def read_next_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank books by PageRank over the graph of borrowers' transitions from one book to the next."""
    return networks.read_next_rank(**_read_network_tables(spark, data_dir))


def borrowing_core(
    spark: SparkSession, data_dir: str, min_partners: int = 5
) -> DataFrame:
    """Find the k-core of the student-book graph: the core collection and its regular readers."""
    return networks.borrowing_core(
        **_read_network_tables(spark, data_dir), min_partners=min_partners
    )


def reading_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities, such as courses, in the student-book graph."""
    return networks.reading_communities(**_read_network_tables(spark, data_dir))


def approx_distinct_borrowers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly borrower sketches per category, and estimate monthly, yearly and all-time distinct counts."""
    store = TableStore(spark, output_dir)
    sketches = audiences.build_monthly_borrower_sketches(
        **scan_tables(spark, data_dir, "loans", "books")
    )
    store.commit(replace={"borrower_sketches": sketches})
    return audiences.estimate_borrowers_per_period(store.read("borrower_sketches"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of borrowers shared by each pair of categories."""
    return audiences.estimate_audience_overlap(
        **scan_tables(spark, data_dir, "loans", "books")
    )
