"""Fine creation. Not idempotent: existing charges are not checked, so calling a function twice charges twice."""

from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from carrel.lending.integrity import apply_defaults
from carrel.lending.rules import IS_RETURNED_LATE, overdue_condition
from carrel.operators.joins import union_all
from carrel.operators.ordering import with_row_numbers
from carrel.operators.tables import Change, append_with_ids

# Primes for the multiplicative hash that maps an id to a fine amount.
_HASH_MULTIPLIER = 7919
_HASH_MODULUS = 1_000_003


class FineType(NamedTuple):
    """A fine's reason text and inclusive amount range in cents."""

    reason: str
    lowest_cents: int
    highest_cents: int

    def amount(self, seed_column: str) -> Column:
        """Hash ``seed_column`` to an amount spread evenly over the range, so retries charge the same amount."""
        hash_sql = f"pmod({seed_column}, {_HASH_MODULUS}) * {_HASH_MULTIPLIER} % {_HASH_MODULUS}"
        cents_sql = f"{self.lowest_cents} + {hash_sql} % {self.highest_cents - self.lowest_cents + 1}"
        return expr(
            f"CAST(CAST({cents_sql} AS DECIMAL(12, 0)) * 0.01 AS DECIMAL(12, 2)) AS amount"
        )


OVERDUE_FINE = FineType("Overdue (not returned)", 500, 999)
LATE_RETURN_FINE = FineType("Returned late", 300, 599)
MANUAL_LATE_FEE = FineType("Manual late fee", 750, 750)
SEED_FINE = FineType("Seed fine", 250, 549)

LATENESS_REASONS = (
    OVERDUE_FINE.reason,
    LATE_RETURN_FINE.reason,
    MANUAL_LATE_FEE.reason,
)


def build_fines(df: DataFrame, fine_type: FineType, today: date) -> DataFrame:
    """Build unpaid fines from rows with a ``loan_id``. ``issued_on`` defaults to today if the column is absent."""
    new_fines = df.select(
        "*", fine_type.amount("loan_id"), lit(fine_type.reason).alias("reason")
    )
    return apply_defaults(new_fines, "fines", today)


def _build_overdue_fines(loans: DataFrame, today: date) -> DataFrame:
    return build_fines(
        loans.filter(overdue_condition(today)).select("loan_id"), OVERDUE_FINE, today
    )


def _build_late_return_fines(loans: DataFrame, today: date) -> DataFrame:
    return build_fines(
        loans.filter(IS_RETURNED_LATE).selectExpr(
            "loan_id", "returned_on AS issued_on"
        ),
        LATE_RETURN_FINE,
        today,
    )


def assess_overdue_fines(fines: DataFrame, loans: DataFrame, today: date) -> Change:
    """Append a fine for each open loan that was due before today."""
    return append_with_ids(
        fines, _build_overdue_fines(loans, today), "fine_id", ["loan_id"]
    )


def assess_late_return_fines(fines: DataFrame, loans: DataFrame, today: date) -> Change:
    """Append a fine for each loan returned after its due date, issued on the return date."""
    return append_with_ids(
        fines, _build_late_return_fines(loans, today), "fine_id", ["loan_id"]
    )


def assess_fines(fines: DataFrame, loans: DataFrame, today: date) -> Change:
    """Append overdue fines followed by late-return fines, assigning all new ids in one pass."""
    new_fines = union_all(
        [_build_overdue_fines(loans, today), _build_late_return_fines(loans, today)]
    )
    return append_with_ids(
        fines, new_fines, "fine_id", [col("reason") != OVERDUE_FINE.reason, "loan_id"]
    )


def charge_late_fee(
    fines: DataFrame,
    loans: DataFrame,
    today: date,
    ids: DataFrame | None = None,
    amount: Decimal | None = None,
) -> Change:
    """Append one manual late fee for each loan in ``ids.loan_id`` that was returned late.

    Without ``ids``, only the loan with the highest id is considered. ``amount`` overrides the standard fee.
    """
    if ids is None:
        target_loans = loans.orderBy(desc("loan_id")).limit(1)
    else:
        target_loans = loans.join(
            ids.select("loan_id").distinct(), "loan_id", "left_semi"
        )
    fine_type = (
        MANUAL_LATE_FEE
        if amount is None
        else FineType(MANUAL_LATE_FEE.reason, *[round(amount * 100)] * 2)
    )
    fees = build_fines(
        target_loans.filter(IS_RETURNED_LATE).select("loan_id"), fine_type, today
    )
    return append_with_ids(fines, fees, "fine_id", ["loan_id"])


def top_up_fines(
    fines: DataFrame, loans: DataFrame, today: date, min_count: int = 10
) -> Change:
    """Append numbered seed fines until there are ``min_count`` fines, assigned to loans round-robin in id order."""
    fine_count, last_id = fines.selectExpr(
        "count(*)", "coalesce(max(fine_id), 0)"
    ).first()
    shortfall = min_count - fine_count
    if shortfall <= 0:
        return Change(fines, fines.limit(0))
    loan_count = loans.count()
    if not loan_count:
        raise ValueError(
            f"{shortfall} more fines are needed, but there are no loans to charge"
        )

    numbered_loans = with_row_numbers(loans.select("loan_id"), ["loan_id"], "place")
    assignments = fines.sparkSession.range(1, shortfall + 1).selectExpr(
        "id", f"(id - 1) % {loan_count} + 1 AS place"
    )
    seed_fines = assignments.join(numbered_loans, "place").select(
        expr(f"{last_id} + id AS fine_id"),
        "loan_id",
        SEED_FINE.amount("id"),
        expr(f"concat('{SEED_FINE.reason} ', id) AS reason"),
    )
    new_fines = apply_defaults(seed_fines, "fines", today).select(*fines.columns)
    return Change(fines.unionByName(new_fines), new_fines)
