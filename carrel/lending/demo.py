"""Demo data generators for a library of any size: students, librarians, one loan per book and the resulting fines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carrel.lending.charges import assess_fines, top_up_fines
from carrel.lending.rules import CHECK_CONSTRAINTS
from carrel.operators.ordering import with_row_numbers
from carrel.sources.tables import empty_table

# Indexed by student_id modulo 4.
MAJORS = ("CS", "Math", "Physics", "Biology")
EMAIL_DOMAIN = "univ.edu"

# Loans start on 12 consecutive days, beginning 24 days ago, and run for 8 days, so all are past
# their due date. Even-numbered loans were returned 2 days late; odd-numbered loans are still open.
FIRST_LOAN_DAYS_AGO = 24
START_DAYS = 12
LOAN_DAYS = 8
DAYS_LATE = 2

# Author is required in the lending tables but optional in the web catalog.
UNKNOWN_AUTHOR = "Unknown"


def generate_students(spark: SparkSession, count: int = 10) -> DataFrame:
    """Generate students with ids 1 to ``count``, cycling through four majors and four years of study."""
    return spark.range(1, count + 1).selectExpr(
        "id AS student_id",
        "concat('Student ', id) AS name",
        f"array{MAJORS}[CAST(id % 4 AS INT)] AS major",
        f"concat('student', id, '@{EMAIL_DOMAIN}') AS email",
        "CAST(id % 4 + 1 AS INT) AS year_of_study",
    )


def generate_librarians(spark: SparkSession, count: int = 10) -> DataFrame:
    """Generate librarians with ids 1 to ``count``, on alternating shifts."""
    return spark.range(1, count + 1).selectExpr(
        "id AS librarian_id",
        "concat('Librarian ', id) AS name",
        f"concat('lib', id, '@{EMAIL_DOMAIN}') AS email",
        "IF(id % 2 = 1, 'morning', 'evening') AS shift",
    )


def generate_loans(
    spark: SparkSession,
    today: date,
    count: int = 12,
    student_count: int = 10,
    librarian_count: int = 10,
) -> DataFrame:
    """Generate loans with ids 1 to ``count``. Loan i is for book i; students and librarians are assigned round-robin.

    The result is empty if ``student_count`` is 0, and ``checked_out_by`` is null if ``librarian_count`` is 0.
    """
    borrowed_on_sql = f"date_add(DATE '{today}', CAST(id % {START_DAYS} AS INT) - {FIRST_LOAN_DAYS_AGO})"
    return spark.range(count if student_count else 0).selectExpr(
        "id + 1 AS loan_id",
        f"try_mod(id, {student_count}) + 1 AS student_id",
        "id + 1 AS book_id",
        f"try_mod(id, {librarian_count}) + 1 AS checked_out_by",
        f"{borrowed_on_sql} AS borrowed_on",
        f"borrowed_on + {LOAN_DAYS} AS due_on",
        f"IF(loan_id % 2 = 0, due_on + {DAYS_LATE}, NULL) AS returned_on",
    )


def generate_demo_library(
    books: DataFrame, today: date, student_count: int = 10, librarian_count: int = 10
) -> dict[str, DataFrame]:
    """Generate the five lending tables with one loan per book. The tables satisfy all schema constraints."""
    spark = books.sparkSession
    book_count = books.count()
    renumbered_books = with_row_numbers(
        books.withColumnRenamed("book_id", "_old_id"), ["_old_id"], "book_id"
    )
    loans = generate_loans(spark, today, book_count, student_count, librarian_count)
    fines = assess_fines(empty_table(spark, "fines"), loans, today).table
    if book_count and student_count:
        fines = top_up_fines(fines, loans, today).table
    return {
        "students": generate_students(spark, student_count),
        "books": _sanitize_books(renumbered_books).select(*books.columns),
        "librarians": generate_librarians(spark, librarian_count),
        "loans": loans,
        "fines": fines,
    }


def _sanitize_books(books: DataFrame) -> DataFrame:
    valid_year = expr(
        f"IF({CHECK_CONSTRAINTS['books']['publication_year']}, publication_year, NULL)"
    )
    return books.fillna({"author": UNKNOWN_AUTHOR}).withColumn(
        "publication_year", valid_year
    )
