"""Jobs that generate fines automatically, plus the end-of-day script.

The table data does not show whether such a job has run, so each run has an idempotency key (``run``,
by default the business date) that is committed with its changes. Rerunning with a committed key only
returns the earlier result; running with a new key applies the charges again.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carrel.concurrency import run_concurrently
from carrel.lending import changes, charges, desk, reports
from carrel.operators.joins import union_all
from carrel.operators.tables import Change
from carrel.plans.dates import TODAY
from carrel.scratch import materialize
from carrel.sources.changes import commit_changes
from carrel.sources.schemas import LENDING_TABLES
from carrel.sources.tables import open_store, scan_table

ChargeFunction = Callable[[DataFrame, DataFrame, date], Change]

_STAGE_COLUMNS = (
    "stage",
    "fine_id",
    "loan_id",
    "status",
    "amount",
    "borrowed_on",
    "due_on",
    "returned_on",
)


def _apply_charge_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    today: date,
    run: str | None,
    charge: ChargeFunction,
) -> DataFrame:
    """Append the fines from ``charge(fines, loans, today)`` unless this run is already committed, and return them."""
    store = open_store(spark, data_dir, output_dir, "loans", "fines")
    idempotency_key = f"{charge.__name__} {run or today}"
    if idempotency_key not in store.marks:
        new_fines_df = charge(store.read("fines"), store.read("loans"), today).changed
        store.commit(
            append={"fines": new_fines_df}, marks={idempotency_key: store.version + 1}
        )
    new_fines_df = store.read_written("fines", store.marks[idempotency_key])
    return new_fines_df.select(
        "loan_id", "fine_id", "amount", "issued_on", "reason", "status"
    )


def assess_fines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    run: str | None = None,
) -> DataFrame:
    """Assess fines on all overdue loans and late returns, and return the new fines."""
    return _apply_charge_once(
        spark, data_dir, output_dir, today, run, charges.assess_fines
    )


def assess_overdue_fines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    run: str | None = None,
) -> DataFrame:
    """Assess fines on overdue loans only, and return the new fines."""
    return _apply_charge_once(
        spark, data_dir, output_dir, today, run, charges.assess_overdue_fines
    )


def assess_late_return_fines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    run: str | None = None,
) -> DataFrame:
    """Assess fines on late returns only, and return the new fines."""
    return _apply_charge_once(
        spark, data_dir, output_dir, today, run, charges.assess_late_return_fines
    )


def charge_late_fee(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    run: str | None = None,
) -> DataFrame:
    """Charge the manual late fee once per late loan in the desk requests, ignoring duplicate requests."""
    fee_requests_df = desk.filter_by_kind(
        scan_table(spark, data_dir, "desk_requests"), "late_fee"
    )

    def charge_named_loans(
        fines_df: DataFrame, loans_df: DataFrame, business_date: date
    ) -> Change:
        return charges.charge_late_fee(
            fines_df, loans_df, business_date, fee_requests_df
        )

    return _apply_charge_once(
        spark, data_dir, output_dir, today, run, charge_named_loans
    )


def top_up_fines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    minimum: int = 10,
) -> DataFrame:
    """Add synthetic seed fines until there are ``minimum`` fines, and return those added by this run."""
    store = open_store(spark, data_dir, output_dir, "loans", "fines")
    result = charges.top_up_fines(
        store.read("fines"), store.read("loans"), today, minimum
    )
    store.commit(append={"fines": result.changed})
    return store.read_written("fines", store.version)


def top_up_fines_per_loan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    per_loan: int = 2,
) -> DataFrame:
    """Generate load test data by seeding fines up to ``per_loan`` times the number of loans."""
    loans_df = open_store(spark, data_dir, output_dir, "loans").read("loans")
    return top_up_fines(spark, data_dir, output_dir, today, per_loan * loans_df.count())


def run_lending_script(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    run: str | None = None,
) -> DataFrame:
    """Publish the five desk reports, then pay the next fine, return the next loan and fine the last loan if late.

    The result contains the affected rows before and after each change.
    """
    store = open_store(spark, data_dir, output_dir, *LENDING_TABLES)
    idempotency_key = f"run_lending_script {run or today}"
    if idempotency_key not in store.marks:
        tables = store.read_all(*LENDING_TABLES)
        next_fine_df, next_loan_df = run_concurrently(
            spark,
            lambda: materialize(reports.first_unpaid_fine(tables["fines"])),
            lambda: materialize(reports.first_active_loan(tables["loans"])),
        )
        fines_df, paid_df = changes.pay_fines(tables["fines"], next_fine_df)
        loans_df, returned_df = changes.return_loans(
            tables["loans"], today, next_loan_df
        )
        fines_df, late_fee_df = charges.charge_late_fee(fines_df, loans_df, today)
        stages_df = union_all(
            [
                next_fine_df,
                paid_df.drop("amount"),
                next_loan_df,
                returned_df,
                late_fee_df.selectExpr("'INSERTED FINE' AS stage", "*"),
            ]
        )
        commit_changes(
            store,
            {
                "loans": Change(loans_df, returned_df),
                "fines": Change(fines_df, union_all([paid_df, late_fee_df])),
            },
            replace=reports.build_desk_reports(tables),
            append={"script_stages": stages_df.select(*_STAGE_COLUMNS)},
            marks={idempotency_key: store.version + 1},
        )
    return store.read_written("script_stages", store.marks[idempotency_key])
