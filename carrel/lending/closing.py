"""Batch processing of the full desk request queue, including deletes, equivalent to sequential processing.

Deletes cannot be blocked, so the ``seq`` at which each existing row is deleted is computed before any other
request is evaluated. Later requests treat that row as missing, and a deleted loan no longer blocks its book.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from carrel.concurrency import run_concurrently
from carrel.lending import changes, desk
from carrel.lending.rules import IS_OPEN
from carrel.operators.joins import lookup, union_all
from carrel.operators.tables import Change
from carrel.operators.verdicts import IS_PENDING, reject_where
from carrel.scratch import write_scratch_with_metrics, write_scratch
from carrel.sources.schemas import key_of

DELETE_REQUEST_KINDS = {
    "students": "delete_student",
    "books": "delete_book",
    "librarians": "delete_librarian",
    "loans": "delete_loan",
}

_PARENT_TABLES = ("books", "librarians", "students")


def apply_request_queue(
    requests: DataFrame,
    tables: Mapping[str, DataFrame],
    today: date,
    last_loan_id: int,
    last_fine_id: int,
) -> tuple[dict[str, Change], DataFrame]:
    """Return the change result for each of the five tables, and each request with its ``verdict`` and any ``new_id``.

    A request's ``loan_id`` or ``fine_id`` only matches rows that existed before the batch, but deleting a parent
    also cascades to loans and fines created in the batch. A delete's verdict is ``applied`` or ``not_found``.
    """
    spark, loans, fines = requests.sparkSession, tables["loans"], tables["fines"]
    requests = write_scratch(requests.distinct())
    deletion_seqs = _compute_deletion_seqs(requests, tables)

    def filter_before_deletion(kind: str, table: str) -> DataFrame:
        joined = desk.filter_by_kind(requests, kind).join(
            deletion_seqs[table], key_of(table), "left"
        )
        return joined.filter("gone_at IS NULL OR seq < gone_at").drop("gone_at")

    def process_checkouts() -> DataFrame:
        checkouts = desk.validate_checkouts(requests, tables, today)
        for parent in _PARENT_TABLES:
            with_deletion_seq = checkouts.join(
                deletion_seqs[parent], key_of(parent), "left"
            )
            checkouts = reject_where(
                with_deletion_seq, "gone_at < seq", "missing_parent"
            ).drop("gone_at")
        end_events = union_all(
            [
                returns.filter(desk.IS_APPLIED),
                deletion_seqs["loans"].withColumnRenamed("gone_at", "seq"),
            ]
        )
        first_end_events = end_events.groupBy("loan_id").agg(
            F.min("seq").alias("seq"), lit(desk.APPLIED).alias("verdict")
        )
        validated = desk.reject_unavailable_checkouts(
            checkouts, loans, first_end_events
        )
        return desk.with_new_ids(
            _resolve_sequential_checkouts(validated, deletion_seqs["students"]),
            last_loan_id,
        )

    returns = write_scratch(
        desk.evaluate_returns(filter_before_deletion("return", "loans"), loans)
    )
    late_fees = desk.evaluate_late_fees(
        filter_before_deletion("late_fee", "loans"), loans, today, returns
    )
    checkouts, fees = run_concurrently(
        spark, process_checkouts, lambda: desk.with_new_ids(late_fees, last_fine_id)
    )
    # Include new loans: an orphaned fine belongs to any new loan that is assigned its loan_id.
    deleted_loans = deletion_seqs["loans"].unionByName(
        _find_cascaded_loans(
            desk.build_new_loans(checkouts), deletion_seqs, "students", "books"
        )
    )
    deletion_seqs["fines"] = fines.join(deleted_loans, "loan_id").select(
        "fine_id", "gone_at"
    )
    payments = write_scratch(
        desk.evaluate_payments(filter_before_deletion("pay", "fines"), fines)
    )
    applied_delete_seqs = union_all(
        deletion_seqs[table].selectExpr("gone_at AS seq")
        for table in DELETE_REQUEST_KINDS
    )
    applied_deletes = requests.join(applied_delete_seqs.distinct(), "seq").withColumn(
        "verdict", lit(desk.APPLIED)
    )
    evaluated = union_all([checkouts, fees, returns, payments, applied_deletes])
    non_checkout_requests = requests.filter(
        col("kind").isin("return", "pay", "late_fee", *DELETE_REQUEST_KINDS.values())
    )
    not_found = non_checkout_requests.join(evaluated, "seq", "left_anti").withColumn(
        "verdict", lit("not_found")
    )

    loans, returned_loans = changes.return_loans(
        loans, today, returns.filter(desk.IS_APPLIED)
    )
    fines, paid_fines = changes.pay_fines(fines, payments.filter(desk.IS_APPLIED))
    new_loans = desk.build_new_loans(checkouts)
    new_fines = desk.build_new_fines(fees, today)
    updated_tables = {
        "loans": loans.unionByName(new_loans),
        "fines": fines.unionByName(new_fines),
    }
    remaining, deletion_log = changes.cascade_delete(
        {**tables, **updated_tables}, deletion_seqs
    )
    librarians, (loans, unassigned_loans) = changes.delete_librarians(
        tables["librarians"], remaining["loans"], deletion_seqs["librarians"]
    )
    table_changes = {
        "students": Change(remaining["students"], deletion_seqs["students"]),
        "books": Change(remaining["books"], deletion_seqs["books"]),
        "librarians": librarians,
        "loans": Change(
            loans,
            union_all(
                [
                    returned_loans,
                    new_loans,
                    unassigned_loans,
                    changes.get_deleted_keys(deletion_log, "loans"),
                ]
            ),
        ),
        "fines": Change(
            remaining["fines"],
            union_all(
                [paid_fines, new_fines, changes.get_deleted_keys(deletion_log, "fines")]
            ),
        ),
    }
    return table_changes, union_all([evaluated, not_found]).select(
        *requests.columns, "verdict", "new_id"
    )


def _compute_deletion_seqs(
    requests: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """For each table except fines, return the keys to delete, with the deleting request's ``seq`` as ``gone_at``."""

    def find_direct_deletes(table: str) -> DataFrame:
        first_deletes = (
            desk.filter_by_kind(requests, DELETE_REQUEST_KINDS[table])
            .groupBy(key_of(table))
            .agg(expr("min(seq) AS gone_at"))
        )
        return write_scratch(
            first_deletes.join(tables[table], key_of(table), "left_semi")
        )

    deletion_seqs = dict(
        zip(
            DELETE_REQUEST_KINDS,
            run_concurrently(
                requests.sparkSession,
                *(partial(find_direct_deletes, name) for name in DELETE_REQUEST_KINDS),
            ),
        )
    )
    return deletion_seqs | {
        "loans": write_scratch(
            _find_cascaded_loans(
                tables["loans"], deletion_seqs, "loans", "students", "books"
            )
        )
    }


def _find_cascaded_loans(
    loans: DataFrame, deletion_seqs: Mapping[str, DataFrame], *source_tables: str
) -> DataFrame:
    """Return the ``loan_id`` and earliest ``gone_at`` of loans removed by a delete on any of ``source_tables``."""
    for table in source_tables:
        loans = loans.join(
            deletion_seqs[table].withColumnRenamed("gone_at", table),
            key_of(table),
            "left",
        )
    return loans.select("loan_id", least(*source_tables).alias("gone_at")).dropna()


def _resolve_sequential_checkouts(
    checkouts: DataFrame, deleted_students: DataFrame
) -> DataFrame:
    """Resolve checkouts of available books. The first open checkout blocks its book until its student is deleted.

    Each iteration resolves a book's checkouts until its next open loan ends. Only later ones go to the next iteration.
    """
    unresolved = write_scratch(checkouts.join(deleted_students, "student_id", "left"))
    verdict_sql = f"""coalesce(verdict, CASE
        WHEN seq <= coalesce(held_from, seq) THEN '{desk.APPLIED}'
        WHEN seq <= coalesce(held_until, seq) THEN 'book_on_loan' END)"""
    resolved_batches = []
    while True:
        blocking_intervals = (
            unresolved.filter(f"{IS_PENDING} AND {IS_OPEN}")
            .groupBy("book_id")
            .agg(
                expr("min(seq) AS held_from"),
                expr("min_by(gone_at, seq) AS held_until"),
            )
        )
        evaluated, metrics = write_scratch_with_metrics(
            lookup(unresolved, blocking_intervals, "book_id")
            .withColumn("verdict", expr(verdict_sql))
            .select(*unresolved.columns),
            standing=expr(f"count_if({IS_PENDING})"),
        )
        resolved_batches.append(evaluated.filter(f"NOT {IS_PENDING}"))
        if not metrics["standing"]:
            return union_all(resolved_batches).drop("gone_at")
        unresolved = evaluated.filter(IS_PENDING)
