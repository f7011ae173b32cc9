"""Jobs that apply the desk request queue to the lending tables.

The jobs can share one output directory: each reads the latest committed tables, falling back to
the input directory for tables that have not been modified. Requests that insert rows are recorded
in ``desk_outcomes`` in the same commit as their changes, and are skipped on subsequent runs.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carrel.concurrency import run_concurrently
from carrel.lending import changes, closing, desk, reports
from carrel.operators.joins import flag_matches, union_all
from carrel.operators.tables import Change
from carrel.plans.dates import TODAY
from carrel.scratch import write_scratch_with_metrics, write_scratch
from carrel.sources.changes import commit_changes
from carrel.sources.schemas import LENDING_TABLES
from carrel.sources.store import TableStore
from carrel.sources.tables import (
    last_given_id,
    high_water_mark_key,
    open_store,
    scan_table,
)

OUTCOMES = "desk_outcomes"
REJECTED_REQUESTS = "refused_desk_requests"

_PARENT_TABLES = ("students", "books", "librarians")


def _read_pending_requests(store: TableStore, data_dir: str) -> DataFrame:
    return store.unseen(
        scan_table(store.spark, data_dir, "desk_requests"), "seq", OUTCOMES
    )


def _requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return desk.filter_by_kind(scan_table(spark, data_dir, "desk_requests"), kind)


def _build_audit_records(evaluated: DataFrame) -> dict[str, DataFrame]:
    """Return the audit rows to append, by table: every outcome, and the full rejected requests."""
    requests = evaluated.withColumnRenamed("verdict", "outcome")
    return {
        OUTCOMES: requests.select("seq", "kind", "book_id", "outcome", "new_id"),
        REJECTED_REQUESTS: requests.filter(f"outcome != '{desk.APPLIED}'").drop(
            "new_id"
        ),
    }


def _process_checkouts(
    store: TableStore,
    requests: DataFrame,
    today: date,
    returns: DataFrame | None = None,
) -> DataFrame:
    loans = store.read("loans")
    validated = desk.validate_checkouts(
        requests, store.read_all(*_PARENT_TABLES), today
    )
    return desk.with_new_ids(
        desk.evaluate_checkouts(validated, loans, returns),
        last_given_id(store, "loans"),
    )


def _process_late_fees(
    store: TableStore,
    requests: DataFrame,
    today: date,
    returns: DataFrame | None = None,
) -> DataFrame:
    evaluated = desk.evaluate_late_fees(requests, store.read("loans"), today, returns)
    return desk.with_new_ids(evaluated, last_given_id(store, "fines"))


def _get_last_ids(store: TableStore) -> dict[str, int]:
    """Return the highest id assigned so far for each table with job-generated ids."""
    table_names = ("books", "loans", "fines")
    return dict(
        zip(
            table_names,
            run_concurrently(
                store.spark,
                *(partial(last_given_id, store, name) for name in table_names),
            ),
        )
    )


def _to_high_water_marks(last_ids: dict[str, int]) -> dict[str, int]:
    return {high_water_mark_key(name): last_id for name, last_id in last_ids.items()}


def close_lending_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Apply all pending requests, including deletes, then publish the five desk reports and return their rows."""
    store = open_store(spark, data_dir, output_dir, *LENDING_TABLES)
    last_ids = _get_last_ids(store)
    table_changes, evaluated = closing.apply_request_queue(
        _read_pending_requests(store, data_dir),
        store.read_all(*LENDING_TABLES),
        today,
        last_ids["loans"],
        last_ids["fines"],
    )
    evaluated, new_last_ids = write_scratch_with_metrics(
        evaluated,
        loans=expr(
            f"greatest(max(IF(kind = 'checkout', new_id, NULL)), {last_ids['loans']})"
        ),
        fines=expr(
            f"greatest(max(IF(kind = 'late_fee', new_id, NULL)), {last_ids['fines']})"
        ),
    )
    commit_changes(
        store,
        table_changes,
        append=_build_audit_records(evaluated),
        marks=_to_high_water_marks(last_ids | new_last_ids),
    )

    desk_reports = reports.build_desk_reports(store.read_all(*LENDING_TABLES))
    _, *report_dfs = run_concurrently(
        spark,
        partial(store.commit, replace=desk_reports),
        *(
            partial(reports.report_rows, name, report)
            for name, report in desk_reports.items()
        ),
    )
    return union_all(report_dfs)


def apply_desk_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Apply checkouts, returns, payments and late fees as if processed sequentially, and return each outcome."""
    store = open_store(spark, data_dir, output_dir, *LENDING_TABLES)
    requests, loans, fines = (
        _read_pending_requests(store, data_dir),
        store.read("loans"),
        store.read("fines"),
    )
    returns = write_scratch(desk.evaluate_returns(requests, loans))
    checkouts, fees, payments = run_concurrently(
        spark,
        lambda: _process_checkouts(store, requests, today, returns),
        lambda: _process_late_fees(store, requests, today, returns),
        lambda: write_scratch(desk.evaluate_payments(requests, fines)),
    )
    loans, closed_loans = changes.return_loans(
        loans, today, returns.filter(desk.IS_APPLIED)
    )
    fines, paid_fines = changes.pay_fines(fines, payments.filter(desk.IS_APPLIED))
    new_loans = desk.build_new_loans(checkouts)
    new_fines = desk.build_new_fines(fees, today)
    commit_changes(
        store,
        {
            "loans": Change(
                loans.unionByName(new_loans), union_all([closed_loans, new_loans])
            ),
            "fines": Change(
                fines.unionByName(new_fines), union_all([paid_fines, new_fines])
            ),
        },
        append=_build_audit_records(union_all([checkouts, fees, returns, payments])),
    )
    return store.read(OUTCOMES).drop("book_id")


def admit_checkouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Create loans for valid checkouts, rejecting books already on loan, and return each checkout's outcome."""
    store = open_store(spark, data_dir, output_dir, "loans", *_PARENT_TABLES)
    checkouts = _process_checkouts(
        store, _read_pending_requests(store, data_dir), today
    )
    store.commit(
        append={
            "loans": desk.build_new_loans(checkouts),
            **_build_audit_records(checkouts),
        }
    )
    return desk.filter_by_kind(store.read(OUTCOMES), "checkout").selectExpr(
        "seq", "book_id", "outcome", "new_id AS loan_id"
    )


def charge_late_fees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Charge the manual late fee once per request that references a loan returned late."""
    store = open_store(spark, data_dir, output_dir, "loans", "fines")
    fees = _process_late_fees(store, _read_pending_requests(store, data_dir), today)
    store.commit(
        append={
            "fines": desk.build_new_fines(fees, today),
            **_build_audit_records(fees),
        }
    )
    fee_outcomes = desk.filter_by_kind(store.read(OUTCOMES), "late_fee").selectExpr(
        "seq", "new_id AS fine_id"
    )
    fines = store.read("fines")
    return fee_outcomes.join(fines, "fine_id").select("seq", *fines.columns)


def return_loans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Close the loans returned today, and return the rows updated by this run."""
    store = open_store(spark, data_dir, output_dir, "loans")
    loan_changes = changes.return_loans(
        store.read("loans"), today, _requests(spark, data_dir, "return")
    )
    commit_changes(store, {"loans": loan_changes})
    return loan_changes.changed


def pay_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark the fines in today's payment requests as paid, and return the rows updated by this run."""
    store = open_store(spark, data_dir, output_dir, "fines")
    fine_changes = changes.pay_fines(
        store.read("fines"), _requests(spark, data_dir, "pay")
    )
    commit_changes(store, {"fines": fine_changes})
    return fine_changes.changed


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested students, books and loans along with their dependent rows, and list the deleted rows."""
    table_names = ("students", "books", "loans", "fines")
    store = open_store(spark, data_dir, output_dir, *table_names)
    delete_requests = {
        name: _requests(spark, data_dir, kind)
        for name, kind in closing.DELETE_REQUEST_KINDS.items()
    }
    remaining, deleted = changes.cascade_delete(
        store.read_all(*table_names), delete_requests
    )
    table_changes = {
        name: Change(table, changes.get_deleted_keys(deleted, name))
        for name, table in remaining.items()
    }
    commit_changes(
        store, table_changes, marks=_to_high_water_marks(_get_last_ids(store))
    )
    return deleted


def delete_librarians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested librarians, and return every loan, flagged if this run set its librarian to null."""
    store = open_store(spark, data_dir, output_dir, "librarians", "loans")
    delete_requests = _requests(spark, data_dir, "delete_librarian")
    loans_before = store.read("loans")
    librarian_changes, loan_changes = changes.delete_librarians(
        store.read("librarians"), loans_before, delete_requests
    )
    commit_changes(store, {"librarians": librarian_changes, "loans": loan_changes})
    flagged = flag_matches(
        loans_before,
        librarian_changes.changed.select("librarian_id"),
        "checked_out_by",
        "cleared",
    )
    return flagged.selectExpr(
        "loan_id", "IF(cleared, NULL, checked_out_by) AS checked_out_by", "cleared"
    )
