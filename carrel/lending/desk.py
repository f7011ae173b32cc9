"""Batch evaluation of the lending desk's request queue, equivalent to sequential processing.

Requests are ordered by ``seq``. Returns and payments depend only on the stored tables, so they are
evaluated first; checkouts and late fees then only need the ``seq`` at which each loan was returned.
Each ``evaluate_*`` function returns one kind of request with a ``verdict``. All take the full queue
except ``evaluate_checkouts``, which takes the output of ``validate_checkouts``.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from carrel.functions.numbers import MAX_BIGINT
from carrel.lending.charges import MANUAL_LATE_FEE, build_fines
from carrel.lending.rules import IS_OPEN, IS_UNPAID
from carrel.operators.joins import lookup
from carrel.operators.ordering import with_row_numbers
from carrel.operators.verdicts import (
    accept_remaining,
    reject_where,
    reject_key_conflicts,
    reject_orphans,
)
from carrel.scratch import materialize
from carrel.sources.schemas import COLUMNS, key_of

APPLIED = "applied"
IS_APPLIED = f"verdict = '{APPLIED}'"


def filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the requests of the given kind, without deduplicating redeliveries."""
    return requests.filter(f"kind = '{kind}'")


def evaluate_returns(requests: DataFrame, loans: DataFrame) -> DataFrame:
    """Mark the first return of each open loan as ``applied`` and the rest as ``unchanged`` or ``not_found``."""
    return _evaluate_settlements(
        filter_by_kind(requests, "return").distinct(), loans, "loan_id", IS_OPEN
    )


def evaluate_payments(requests: DataFrame, fines: DataFrame) -> DataFrame:
    """Mark the first payment of each unpaid fine as ``applied`` and the rest as ``unchanged`` or ``not_found``."""
    return _evaluate_settlements(
        filter_by_kind(requests, "pay").distinct(), fines, "fine_id", IS_UNPAID
    )


def _evaluate_settlements(
    requests: DataFrame, table: DataFrame, key: str, outstanding_condition: str
) -> DataFrame:
    first_requests = (
        requests.groupBy(key)
        .agg(expr("min(seq) AS _first_seq"))
        .join(table.selectExpr(key, f"{outstanding_condition} AS _outstanding"), key)
    )
    evaluated = reject_where(
        lookup(requests, first_requests, key), "_first_seq IS NULL", "not_found"
    )
    evaluated = reject_where(
        evaluated, "NOT _outstanding OR seq > _first_seq", "unchanged"
    )
    return accept_remaining(evaluated, APPLIED).select(*requests.columns, "verdict")


def _with_return_seq(loans: DataFrame, returns: DataFrame | None) -> DataFrame:
    """Add ``_return_seq``, the ``seq`` that closes the loan, or ``MAX_BIGINT`` (after all requests) if none does."""
    if returns is None:
        return loans.withColumn("_return_seq", lit(MAX_BIGINT))
    applied_returns = returns.filter(IS_APPLIED).selectExpr(
        "loan_id", "seq AS _return_seq"
    )
    return loans.join(applied_returns, "loan_id", "left").fillna(
        {"_return_seq": MAX_BIGINT}
    )


def evaluate_late_fees(
    requests: DataFrame, loans: DataFrame, today: date, returns: DataFrame | None = None
) -> DataFrame:
    """Mark a fee request as ``applied`` if its loan was returned late as of that ``seq``. Repeat requests charge again."""
    fee_requests = filter_by_kind(requests, "late_fee").distinct()
    target_loans = loans.join(fee_requests.select("loan_id").distinct(), "loan_id")
    loan_dates = _with_return_seq(
        target_loans.selectExpr(
            "loan_id", "due_on AS _due", "returned_on AS _returned"
        ),
        returns,
    )
    return_date_sql = f"IF(_return_seq < seq, DATE '{today}', _returned)"
    evaluated = reject_where(
        lookup(fee_requests, loan_dates, "loan_id"), "_due IS NULL", "not_found"
    )
    evaluated = reject_where(
        evaluated, f"NOT coalesce({return_date_sql} > _due, false)", "unchanged"
    )
    return accept_remaining(evaluated, APPLIED).select(*fee_requests.columns, "verdict")


def validate_checkouts(
    requests: DataFrame, tables: Mapping[str, DataFrame], today: date
) -> DataFrame:
    """Return the checkouts, rejecting bad field values as ``invalid`` and orphans as ``missing_parent``."""
    checkouts = (
        filter_by_kind(requests, "checkout")
        .distinct()
        .withColumn("borrowed_on", coalesce("borrowed_on", lit(today)))
    )
    validated = reject_where(
        checkouts,
        "student_id IS NULL OR book_id IS NULL OR due_on IS NULL OR due_on < borrowed_on",
        "invalid",
    )
    # Join books first: Spark cannot split a skewed book_id partition in a join that directly follows another on book_id.
    for parent in ("books", "librarians", "students"):
        validated = reject_orphans(
            validated,
            key_of(parent),
            tables[parent].select(key_of(parent)),
            "missing_parent",
        )
    return validated


def reject_unavailable_checkouts(
    checkouts: DataFrame, loans: DataFrame, returns: DataFrame | None = None
) -> DataFrame:
    """Reject checkouts as ``book_on_loan`` if an existing loan of the book is still open at their ``seq``."""
    books_on_loan = (
        _with_return_seq(loans.filter(IS_OPEN).select("loan_id", "book_id"), returns)
        .groupBy("book_id")
        .agg(expr("max(_return_seq) AS _out_until"))
    )
    joined = lookup(checkouts, books_on_loan, "book_id").select(
        *checkouts.columns, "_out_until"
    )
    return reject_where(joined, "seq <= _out_until", "book_on_loan").drop("_out_until")


def evaluate_checkouts(
    checkouts: DataFrame, loans: DataFrame, returns: DataFrame | None = None
) -> DataFrame:
    """Evaluate validated checkouts so that no book is lent while it is already on loan.

    Once a book is available, checkouts are ``applied`` up to and including the first that stays open.
    All later ones are rejected as ``book_on_loan``, even those that already have a return date.
    """
    validated = materialize(reject_unavailable_checkouts(checkouts, loans, returns))
    return accept_remaining(
        reject_key_conflicts(
            validated, ["book_id"], "seq", "book_on_loan", claims=IS_OPEN
        ),
        APPLIED,
    )


def with_new_ids(evaluated: DataFrame, last_id: int) -> DataFrame:
    """Add a sequential ``new_id`` to applied requests in ``seq`` order, starting at ``last_id + 1``."""
    numbered = with_row_numbers(
        evaluated, [expr(f"NOT {IS_APPLIED}"), "seq"], "new_id", start=last_id + 1
    )
    return numbered.withColumn("new_id", expr(f"IF({IS_APPLIED}, new_id, NULL)"))


def build_new_loans(checkouts: DataFrame) -> DataFrame:
    """Build loan rows from applied checkouts, using ``new_id`` as the loan id."""
    applied = checkouts.filter(IS_APPLIED).drop("loan_id")
    return applied.withColumnsRenamed(
        {"new_id": "loan_id", "librarian_id": "checked_out_by"}
    ).select(*COLUMNS["loans"])


def build_new_fines(late_fees: DataFrame, today: date) -> DataFrame:
    """Build fine rows from applied late-fee requests, using ``new_id`` as the fine id."""
    applied = late_fees.filter(IS_APPLIED).selectExpr("new_id AS fine_id", "loan_id")
    return build_fines(applied, MANUAL_LATE_FEE, today).select(*COLUMNS["fines"])
