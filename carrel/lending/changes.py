"""Bulk updates and deletes for the lending tables: fine payments, loan returns and cascading deletes."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from carrel.concurrency import run_concurrently
from carrel.lending.reports import first_active_loan, first_unpaid_fine
from carrel.lending.rules import IS_OPEN, IS_UNPAID
from carrel.operators.joins import flag_matches, union_all
from carrel.operators.tables import Change
from carrel.scratch import write_scratch
from carrel.sources.schemas import key_of


def pay_fines(fines: DataFrame, ids: DataFrame | None = None) -> Change:
    """Mark the unpaid fines in ``ids.fine_id`` as paid. Defaults to the unpaid fine with the lowest id."""
    target_ids = first_unpaid_fine(fines) if ids is None else ids
    table, paid_fines = _update_rows(
        fines, target_ids, "fine_id", IS_UNPAID, "status", "paid"
    )
    return Change(
        table,
        paid_fines.selectExpr("fine_id", "'UPDATED' AS stage", "status", "amount"),
    )


def return_loans(loans: DataFrame, today: date, ids: DataFrame | None = None) -> Change:
    """Mark the open loans in ``ids.loan_id`` as returned today. Defaults to the open loan with the lowest id."""
    target_ids = first_active_loan(loans) if ids is None else ids
    table, returned_loans = _update_rows(
        loans, target_ids, "loan_id", IS_OPEN, "returned_on", today
    )
    return Change(
        table,
        returned_loans.selectExpr(
            "loan_id", "'UPDATED LOAN' AS stage", "borrowed_on", "due_on", "returned_on"
        ),
    )


def _update_rows(
    table: DataFrame,
    target_ids: DataFrame,
    key: str,
    condition: str,
    column: str,
    value: object,
) -> Change:
    """Set ``column`` to ``value`` in rows that match ``target_ids`` on ``key`` and satisfy the SQL ``condition``."""
    distinct_ids = target_ids.select(key).distinct()
    new_value = when(expr(f"_named AND {condition}"), lit(value)).otherwise(col(column))
    return Change(
        flag_matches(table, distinct_ids, key, "_named")
        .withColumn(column, new_value)
        .drop("_named"),
        table.filter(condition)
        .join(distinct_ids, key, "left_semi")
        .withColumn(column, lit(value)),
    )


def delete_librarians(
    librarians: DataFrame, loans: DataFrame, ids: DataFrame
) -> tuple[Change, Change]:
    """Delete the librarians in ``ids.librarian_id`` and set ``checked_out_by`` to null on their loans.

    Returns the change results for librarians and loans. The changed loan rows still hold the
    deleted librarian's id.
    """
    target_ids = ids.select("librarian_id").distinct()
    deleted = librarians.join(target_ids, "librarian_id", "left_semi")
    flagged = flag_matches(
        loans,
        write_scratch(deleted.select("librarian_id")),
        "checked_out_by",
        "_cleared",
    )
    updated_loans = flagged.withColumn(
        "checked_out_by", expr("IF(_cleared, NULL, checked_out_by)")
    ).drop("_cleared")
    return (
        Change(librarians.join(target_ids, "librarian_id", "left_anti"), deleted),
        Change(updated_loans, flagged.filter("_cleared").drop("_cleared")),
    )


def cascade_delete(
    tables: Mapping[str, DataFrame], ids: Mapping[str, DataFrame]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete students, books and loans, cascading to dependent loans and fines.

    ``ids`` maps any of ``students``, ``books`` and ``loans`` to a DataFrame of primary keys to delete.
    A key that does not exist deletes nothing, even if orphaned rows reference it. Returns the four
    updated tables and a deletion log with the ``table_name``, ``row_id`` and ``cause`` of each deleted row.
    """

    def get_requested_keys(name: str) -> DataFrame:
        return ids.get(name, tables[name].limit(0)).select(key_of(name)).distinct()

    def find_existing_keys(name: str) -> DataFrame:
        return write_scratch(
            tables[name]
            .select(key_of(name))
            .join(get_requested_keys(name), key_of(name))
        )

    spark = tables["loans"].sparkSession
    students, books = run_concurrently(
        spark,
        lambda: find_existing_keys("students"),
        lambda: find_existing_keys("books"),
    )
    loans = flag_matches(
        tables["loans"], get_requested_keys("loans"), "loan_id", "_named"
    )
    loans = flag_matches(loans, students, "student_id", "_student_gone")
    loans = flag_matches(loans, books, "book_id", "_book_gone")
    cause_sql = "CASE WHEN _named THEN 'requested' WHEN _student_gone THEN 'student' WHEN _book_gone THEN 'book' END"
    deleted = {
        "students": students.withColumn("cause", lit("requested")),
        "books": books.withColumn("cause", lit("requested")),
        "loans": write_scratch(
            loans.selectExpr("loan_id", f"{cause_sql} AS cause").filter(
                "cause IS NOT NULL"
            )
        ),
    }
    fines = tables["fines"].join(deleted["loans"], "loan_id", "left_semi")
    deleted["fines"] = fines.selectExpr("fine_id", "'loan' AS cause")

    remaining = {
        name: tables[name].join(deleted_keys, key_of(name), "left_anti")
        for name, deleted_keys in deleted.items()
    }
    deletion_log = union_all(
        deleted_keys.selectExpr(
            f"'{name}' AS table_name", f"{key_of(name)} AS row_id", "cause"
        )
        for name, deleted_keys in deleted.items()
    )
    return remaining, deletion_log


def get_deleted_keys(deletion_log: DataFrame, table_name: str) -> DataFrame:
    """Return one table's deleted primary keys from the ``cascade_delete`` deletion log."""
    return deletion_log.filter(col("table_name") == table_name).select(
        col("row_id").alias(key_of(table_name))
    )
